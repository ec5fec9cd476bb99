"""File sources: exact round trips from the Parquet tables, and plan checks."""

import json

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from docfacts.operators import evaluation
from docfacts.sources import files
from docfacts.sources.tables import FILINGS, Tables


def test_filings_jsonl_round_trip(spark, odd, tmp_path):
    rows = pq.read_table(f"{odd}/filings.parquet").to_pylist()
    paths = {}
    for split in ("train", "validation", "test"):
        folder = tmp_path / split
        folder.mkdir()
        with open(folder / "part.jsonl", "w") as out:
            for r in rows:
                if r["split"] == split:
                    rec = {k: v for k, v in r.items() if k != "split" and v is not None}
                    if rec.get("cik", "").isdigit() and not rec["cik"].startswith("0"):
                        rec["cik"] = int(rec["cik"])  # numeric ids occur in JSON sources
                    out.write(json.dumps(rec) + "\n")
        paths[split] = str(folder)
    got = files.read_filings_jsonl(spark, paths)
    assert got.schema.fieldNames() == FILINGS.fieldNames() + ["split_pos"]
    want = Tables(spark, odd).filings
    assert sorted(got.drop("split_pos").collect(), key=repr) == sorted(want.collect(), key=repr)


def test_ground_truth_json_round_trip(spark, odd, tmp_path):
    records = pq.read_table(f"{odd}/annotations.parquet").to_pylist()
    for r in records:
        doc = {"metadata": {"source": r["source"], "company": r["company"], "filing_type": "10-K",
                            "doc_year": r["doc_year"], "notes": r["notes"], "cik": r["cik"],
                            "file_name": r["file_name"]},
               "ground_truth": []}
        for e in r["entries"] or []:
            variables = {}
            for v in e["variables"] or []:
                variables[v["variable"]] = {"value": json.loads(v["value_json"]),
                                            "source_chunk_ids": v["source_chunk_ids"]}
            doc["ground_truth"].append({"year": e["year"], "filing_date": e["filing_date"],
                                        "variables": variables})
        with open(tmp_path / f"{r['truth_id']}.json", "w") as out:
            json.dump(doc, out, indent=2)
    got = files.read_ground_truth_json(spark, str(tmp_path))
    # One file per record: records sharing a file_name are distinct files here,
    # so compare the single-record files with the truth they carry.
    counts = {}
    for r in records:
        counts[r["file_name"]] = counts.get(r["file_name"], 0) + 1
    single = [n for n, c in counts.items() if c == 1]
    a = evaluation.ingest_truth(got).filter(F.col("file_name").isin(single))
    b = evaluation.ingest_truth(Tables(spark, odd).annotations).filter(F.col("file_name").isin(single))
    norm = lambda df: sorted((r.file_name, r.obs_year, r.variable, r.cik_norm, r.doc_year,
                              json.loads(r.value_json)) for r in df.collect())
    assert norm(a) == norm(b)


def test_broken_lines_change_no_other_and_blank_ones_are_none(spark, tmp_path):
    # Made-up lines, most of them damaged on purpose.
    good = '{"file_name": "a.htm", "cik": 52, "section_1": " é\\n\\u2028 "}'
    broken = ['{"file_name": "b.htm", "cik": "1"', "[1, 2]", "null", "{'file_name': 'c'}", '{"file_name": "d"} and more', "text"]
    (tmp_path / "train.jsonl").write_text("\n".join([good, *broken, "", good, " "]) + "\n")
    rows = files.read_filing_lines(spark, {"train": str(tmp_path / "train.jsonl")}).collect()
    assert sorted(r.broken for r in rows if r.broken is not None) == sorted(broken)
    assert all(r.file_name is None and r.cik is None for r in rows if r.broken is not None)
    assert [(r.file_name, r.cik, r.section_1, r.section_2) for r in rows if r.broken is None] == [("a.htm", "52", " é\n\u2028 ", None)] * 2


def test_one_of_several_truth_files_counts(spark, tmp_path):
    # Made-up values.
    def save(name, truth_id, value):
        entry = {"year": 2004, "variables": {"net": {"value": value, "source_chunk_ids": []}}}
        meta = {"file_name": name[0], **({"truth_id": truth_id} if truth_id else {})}
        (tmp_path / f"{name}.json").write_text(json.dumps({"metadata": meta, "ground_truth": [entry]}, indent=1))
    save("a1", 7, 1), save("a2", 3, 2), save("b1", None, "355"), save("b2", None, ["x", "Y "]), save("b0", None, 5), save("c", 1, [1])
    truth = evaluation.typed_truth(evaluation.ingest_truth(files.read_ground_truth_json(spark, str(tmp_path))))
    assert {r.file_name: (r.number, r.text, r["items"]) for r in truth.collect()} == {
        "a": (1.0, None, None), "b": (None, None, ["x", "Y "]), "c": (None, None, None)}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_retrieval_and_scoring_stay_in_the_jvm(spark, sf0001):
    from docfacts.plans.corpus import FilingRetrieval
    r = FilingRetrieval(spark, sf0001)
    r.chunks
    for df in (r.query_hits(), evaluation.score_extractions(
            Tables(spark, sf0001).extracted_values, evaluation.ingest_truth(Tables(spark, sf0001).annotations),
            Tables(spark, sf0001).variable_specs)):
        plan = _plan(df)
        for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
            assert bad not in plan, bad
