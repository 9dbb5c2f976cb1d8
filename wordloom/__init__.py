"""wordloom: text analytics on Spark DataFrames.

Word counts, token and vocabulary features, TF-IDF, hashed term counts,
k-means clustering of documents and numeric points, and logistic-regression
text classifiers, all written as Spark SQL / MLlib jobs that keep the data
distributed.  Sub-packages:

- ``functions``: column expressions (line splitting, single-space words,
  whitespace tokens, whole-file trim, base names, UTF-8 repair).
- ``sources``:   readers for folders of files, CSV exports and tables.
- ``operators``: DataFrame-to-DataFrame building blocks and ML stages.
- ``plans``:     the named jobs, each a function of (spark, tables_dir).
- ``streaming``: Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
