from docfacts.llm import licenses

FILES = "path string, text string, license string"


def found(spark, rows):
    files = spark.createDataFrame([(p, t, "extra") for p, t in rows], FILES)
    return {r.path: (r.license, r.found) for r in licenses.license_of_files(files).collect()}


def test_notices_and_inheritance(spark):
    body = "some words of a file\n" * 5
    got = found(spark, [
        ("a/LICENSE", "Released under the MIT License."), ("a/x.txt", body), ("a/b/c/y.txt", body),
        ("a/b/LICENSE.md", "Licensed under the Apache License, Version 2.0"), ("z/q.txt", body),
        ("a/own.txt", body + "This work is licensed under the GNU General Public License, version 3.\n" + body),
        ("a/nc.txt", "Licensed under CC BY-NC 4.0."), ("top.txt", None), (None, ""), ("a/x.txt", body),
        ("z/words.txt", "the license of the work under version control was released")])
    assert got == {
        "a/LICENSE": ("MIT", "file"), "a/x.txt": ("MIT", "inherited"), "a/b/c/y.txt": ("Apache-2.0", "inherited"),
        "a/b/LICENSE.md": ("Apache-2.0", "file"), "z/q.txt": (None, None), "a/own.txt": ("GPL-3.0", "header"),
        "a/nc.txt": ("CC-BY-NC-4.0", "header"), "top.txt": (None, None), "": (None, None), "z/words.txt": (None, None)}
    assert found(spark, []) == {}


def test_every_template_finds_itself(spark):
    got = found(spark, [(f"f{k}", f"x\n{text}\ny") for k, (_, text) in enumerate(licenses.TEMPLATES)])
    assert [got[f"f{k}"][0] for k in range(len(licenses.TEMPLATES))] == [name for name, _ in licenses.TEMPLATES]
