import re
from itertools import permutations

import pytest

from tavola.llm import filter_audit

DOCS = "doc_id long, source string, text string, quality int"
LABELS = "doc_id long, quality int, toxic int"
LONG = " ".join(f"word{i}" for i in range(60))
#: Texts made up for the test, each failing other filters.
TEXTS = [LONG, LONG, LONG + " #", "short", "short", "SHORT $", None, "", "a " * 60, "a " * 60 + "|", "A " * 60, LONG.upper(), " ".join(f"W{i} x{i}" for i in range(40)), "été" * 50, "\x0b\x1c" * 9]
SOURCES = ["web", "news", None, "", "web"]


def _brute_force(docs, labels):
    """Apply every order of the filters to the rows one after the other."""
    seen, fails = set(), {}
    for doc_id, _, text in sorted(docs, key=lambda row: row[0]):
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails[doc_id] = {
            letter for letter, bad in {
                "A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
                "D": bool(re.search(r"[#$%&*|]", text)), "E": text in seen,
            }.items() if bad
        }
        seen.add(text)
    found = {}
    for part in {source or "" for _, source, _ in docs}:
        own = [doc_id for doc_id, source, _ in docs if (source or "") == part]
        total = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = own
            for step, letter in enumerate(order, 1):
                removed = [i for i in left if letter in fails[i]]
                left = [i for i in left if letter not in fails[i]]
                total[letter] += len(removed)
                found[part, "".join(order), step] = [
                    len(left), len(removed), sum(letter in fails[i] for i in own) - len(removed), sum(fails[i] == {letter} for i in own),
                    sum(labels.get(i, (0, 0))[0] == 1 for i in removed), sum(labels.get(i, (0, 0))[1] == 1 for i in removed),
                ]
        for (of, order, step), row in found.items():
            if of == part:
                row.append(total[order[step - 1]])
    return found


def test_audit_equals_filtering_in_every_order(spark):
    docs = [(i * 7 % 101, SOURCES[i % 5], TEXTS[i % len(TEXTS)]) for i in range(90)]
    labels = {i: (i % 2, i % 3 == 0 and 1 or None) for i, _, _ in docs if i % 5}
    table = spark.createDataFrame([(*row, 9) for row in docs], DOCS).repartition(5)
    found = filter_audit.audit(table, spark.createDataFrame([(i, *pair) for i, pair in labels.items()], LABELS)).collect()
    assert {tuple(row)[:3]: list(row)[3:] for row in found} == _brute_force(docs, labels)
    assert len(found) == 3 * 120 * 5


@pytest.mark.parametrize("rows, expected", [([], 0), ([(None, None, None, None)], 600)])
def test_audit_of_few_rows(spark, rows, expected):
    assert filter_audit.audit(spark.createDataFrame(rows, DOCS), spark.createDataFrame([], LABELS)).count() == expected
