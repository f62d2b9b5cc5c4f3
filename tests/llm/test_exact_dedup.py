import hashlib
import re
from collections import defaultdict

from tidewatch.llm.exact_dedup import exact_groups

SCHEMA = "doc_id long, text string, digest string, keep_id int"


def expected(rows):
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append((-len(text or ""), doc_id))
    return sorted(
        (doc_id, min(group)[1], len(group), doc_id == min(group)[1], hashlib.sha256(key.encode()).hexdigest())
        for key, group in groups.items()
        for _, doc_id in group
    )


def test_groups_match_brute_force_on_odd_rows(spark):
    texts = ["a b", "ab", "a\tb\n", None, "", " ", "é à", "éà", "x" * 200_000, "x" * 200_000 + " ", "A b", " "]
    rows = [(i, text, "clash", 1) for i, text in enumerate(texts)] + [(3, None, None, None)]
    rows += [(100 + i, "hot copy", None, None) for i in range(300)]
    found = exact_groups(spark.createDataFrame(rows, SCHEMA), tracked=16)
    assert sorted(map(tuple, found.collect())) == expected(rows)


def test_empty_table(spark):
    assert exact_groups(spark.createDataFrame([], SCHEMA)).collect() == []
