"""docfacts: retrieval-augmented fact extraction and scoring as Spark DataFrame jobs.

The package turns raw annual-report filings into assembled documents, cuts them
into overlapping chunks, indexes the chunks by TF-IDF, answers whole tables of
queries by cosine similarity, extracts numeric and categorical facts (by native
rules or a pluggable language-model backend) and scores them against ground
truth.  Every step is a function from DataFrames to DataFrames.
"""

__version__ = "0.1.0"
