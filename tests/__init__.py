"""Tests of the wordloom library."""
