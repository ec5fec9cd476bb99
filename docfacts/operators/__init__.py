"""DataFrame -> DataFrame operators: documents, chunks, index, retrieval,
extraction, replies, inference and evaluation."""
