import textwrap
from importlib import resources

from lifeboat.llm.licenses import scan_licenses

MIT = (resources.files("lifeboat.llm") / "license_texts" / "MIT.txt").read_text(encoding="utf-8")


def found(docs):
    return {r.doc_id: (r.text_license, r.line_licenses) for r in scan_licenses(docs).collect()}


def test_whole_texts_in_other_spelling(make_docs):
    varied = MIT.replace("<year> <copyright holders>", "2020-2024 Someone Else").replace("sublicense", "sub-license").replace('"', "'").upper()
    wrapped = "\n".join(textwrap.fill(line, 50) for line in varied.split("\n"))
    got = found(make_docs([MIT, varied, wrapped, MIT + "\nand more", "x " + MIT]))
    assert [got[i][0] for i in range(5)] == ["MIT", "MIT", "MIT", None, None]


def test_long_licences_as_whole_documents(make_docs):
    folder = resources.files("lifeboat.llm") / "license_texts"
    names = ["Apache-2.0", "GPL-2.0-only", "GPL-3.0-only", "LGPL-2.1-only", "MPL-2.0", "CC0-1.0", "Apache-2.0_notice"]
    texts = [(folder / f"{name}.txt").read_text(encoding="utf-8") for name in names]
    assert min(len(text.split()) for text in texts[:-1]) > 900
    got = found(make_docs([*texts, texts[1].replace("\n", "\r\n")]))
    assert [got[i][0] for i in range(8)] == [*names[:-1], "Apache-2.0", "GPL-2.0-only"]


def test_notices_and_odd_rows(make_docs):
    got = found(make_docs([
        "text\n  released under the MIT Licence\nmore", "Licensed under CC BY-NC 4.0.", None, "", "mit license", "Mit und.\n" * 50000,
        "All rights reserved.\nReleased under the MIT License.\nReleased under the MIT License.",
    ]))
    assert got[0] == (None, ["MIT"]) and got[1] == ("CC-BY-NC-4.0", ["CC-BY-NC-4.0"])
    assert got[2] == got[3] == got[4] == got[5] == (None, [])
    assert got[6] == (None, ["LicenseRef-all-rights-reserved", "MIT"])


def test_repeated_rows_and_clashing_columns(make_docs):
    docs = make_docs([(1, MIT, None, None), (1, MIT, None, None), (None, MIT, None, None)]).selectExpr("*", "1 AS license", "2 AS digest")
    assert [r.text_license for r in scan_licenses(docs).collect()] == ["MIT"] * 3


def test_every_notice_in_the_documents_is_found(documents):
    with_notice = {r.doc_id for r in documents.where("text rlike '(?m)^(Released under the MIT License|Licensed under CC BY-NC 4.0|Licensed under the Apache License, Version 2.0|All rights reserved)[.]$'").select("doc_id").collect()}
    got = {r.doc_id for r in scan_licenses(documents).where("has_license").collect()}
    assert with_notice and with_notice <= got


def test_empty_table(make_docs):
    assert found(make_docs([])) == {}
