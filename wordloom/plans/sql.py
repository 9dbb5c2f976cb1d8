"""DuckDB statements of the queries whose answer plain SQL can state.

Each statement runs over the Parquet tables registered as views under their
table names.  They are independent checks of the Spark jobs, kept beside the
jobs' code and collected here by query name.
"""

from wordloom.plans.documents import FILE_BASENAME_SQL, RELEASE_NAME_FIELDS_SQL
from wordloom.plans.features import (
    ITEM_TYPE_COUNTS_SQL,
    JOURNAL_ARTICLES_SQL,
    TOKENIZE_ABSTRACTS_SQL,
)
from wordloom.plans.words import (
    ABSTRACT_WORD_COUNT_SQL,
    DOCUMENT_WORD_COUNT_SQL,
    LOWERCASE_POSTS_SQL,
    REQUEST_LINE_WORDS_SQL,
)

ORACLE_SQL = {
    "split_on_space": REQUEST_LINE_WORDS_SQL,
    "abstract_word_count": ABSTRACT_WORD_COUNT_SQL,
    "document_word_count": DOCUMENT_WORD_COUNT_SQL,
    "lowercase_text": LOWERCASE_POSTS_SQL,
    "file_basename": FILE_BASENAME_SQL,
    "release_name_fields": RELEASE_NAME_FIELDS_SQL,
    "journal_articles": JOURNAL_ARTICLES_SQL,
    "item_type_counts": ITEM_TYPE_COUNTS_SQL,
    "tokenize_abstracts": TOKENIZE_ABSTRACTS_SQL,
}
