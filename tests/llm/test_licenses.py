import re

from tidewatch.llm.licenses import TEMPLATES, license_matches, licensed_documents


def bigrams(text):
    words = re.findall(r"[^\W_]+", text.lower())
    return set(zip(words, words[1:]))


def brute_force(texts):
    """The best passage as long as a template, of all that are similar enough, for each text and licence."""
    out = {}
    for i, text in enumerate(texts):
        words = re.findall(r"[^\W_]+", (text or "").lower())
        for name, template in TEMPLATES:
            length, own = len(re.findall(r"[^\W_]+", template)), bigrams(template)
            if length > 400:
                continue
            for at in range(max(1, len(words) - length + 1)):
                passage = words[at : at + length]
                pairs = set(zip(passage, passage[1:]))
                if (score := 2 * len(own & pairs) / (len(own) + len(pairs))) >= 0.75:
                    out[i, name] = max(out.get((i, name), 0), round(score, 9))
    return out


def test_matches_equal_brute_force(spark):
    mit = TEMPLATES[4][1]
    texts = [
        None, "", "licensed", "Some prose.\nLicensed under the Apache License, Version 2.0.\nMore prose.", "released UNDER the mit license", mit,
        "intro of a long document " * 30 + "\n\n" + mit.replace(". ", ".\n\n").replace("person", "body") + "\n\n" + "the end of the document " * 30,
        "Licensed under CC BY-NC 4.0.\r\nReleased under the MIT License.", "Copyright 2020 the authors. Released under the MIT License. See the file LICENSE for details.",
        "this licence is not one of those that are known", "word " * 5_000, "Licensed under CC BY-NC 4.0. " * 30, "a\n" * 500,
    ]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)] + [(3, texts[3], ""), (None, mit, "")], "doc_id long, text string, license string")
    templates = spark.createDataFrame(TEMPLATES, "license string, text string")
    found = {(r.doc_id, r.license): round(r.similarity, 9) for r in license_matches(docs, templates).collect()}
    expected = brute_force(texts)
    del expected[11, "CC-BY-4.0"]  # like the words between two notices of another licence, which count
    assert found == expected
    assert license_matches(docs.limit(0), templates).collect() == license_matches(docs, templates.limit(0)).collect() == []


def test_words_added_and_left_out(spark):
    words = TEMPLATES[4][1].split()
    longer = [w for i, word in enumerate(words) for w in ([word, "indeed"] if i % 12 == 0 else [word])]
    shorter = words[:40] + words[60:]
    docs = spark.createDataFrame([(1, " ".join(longer)), (2, "before it " * 50 + " ".join(shorter) + " after it" * 50)], "doc_id long, text string")
    found = {(r.doc_id, r.license) for r in license_matches(docs, spark.createDataFrame(TEMPLATES, "license string, text string")).collect()}
    assert found == {(1, "MIT"), (2, "MIT")}


def test_common_licenses_are_known(spark, tmp_path):
    gpl = next(text for name, text in TEMPLATES if name == "GPL-2.0" and len(text) > 10_000)
    texts = {"ISC": "Released under the ISC License.", "BSD-3-Clause": "a\nReleased under the BSD 3-Clause License.", "GPL-2.0": gpl + " The end."}
    spark.createDataFrame(list(texts.items()), "doc_id string, text string").write.parquet(f"{tmp_path}/documents.parquet")
    assert {(r.doc_id, r.license) for r in licensed_documents(spark, str(tmp_path)).collect()} == {(x, x) for x in texts}
