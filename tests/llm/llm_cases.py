"""Small document tables that the tests build, odd rows included. All texts are made up for the tests."""

DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def documents(spark, rows):
    """Rows of (doc_id, text) or (doc_id, text, lang, source), with columns whose names could clash."""
    full = [(r[0], r[1], r[2] if len(r) > 2 else "en", r[3] if len(r) > 3 else "s", None) for r in rows]
    return spark.createDataFrame(full, DOCS)


def saved(spark, tmp_path, rows, name="documents"):
    """The rows as a stored table; returns its folder."""
    documents(spark, rows).write.parquet(f"{tmp_path}/{name}.parquet")
    return str(tmp_path)


ODD_TEXTS = [None, "", " \n\t ", "one", "a b", "x" * 30_000, "Ünï çödé \U0001f600 words", "\n\n", "1" * 20_000]
