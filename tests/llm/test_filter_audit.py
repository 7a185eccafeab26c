"""Counts of all filter orders against filters applied one after the other."""

import itertools
import re
from collections import Counter

from orderlens.llm import filter_audit

DOCUMENTS = "doc_id long, text string, source string, part string"
LABELS = "doc_id long, quality int, toxic int"


def one_by_one(documents, labels):
    marks = {doc_id: (quality, toxic) for doc_id, quality, toxic in labels}
    found, removals = {}, Counter()
    rows = []
    for doc_id, text, source, _ in documents:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        smaller = [d for d, t, *_ in documents if (t or "") == text and None not in (d, doc_id) and d < doc_id]
        failed = {"A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
                  "D": re.search("[#$%&*|]", text), "E": smaller}
        rows.append((source or "", {x for x, f in failed.items() if f}, *marks.get(doc_id, (0, 0))))
    for part in {row[0] for row in rows}:
        for order in itertools.permutations("ABCDE"):
            left, gone = [row for row in rows if row[0] == part], []
            for step, letter in enumerate(order, 1):
                out = [row for row in left if letter in row[1]]
                redundant = sum(letter in row[1] for row in gone)
                left, gone = [row for row in left if letter not in row[1]], gone + out
                found[part, "".join(order), step] = [len(left), len(out), redundant, sum(row[1] == {letter} for row in left + gone),
                                                     sum(row[2] == 1 for row in out), sum(row[3] == 1 for row in out)]
                removals[part, letter] += len(out)
    return {key: (*counts, removals[key[0], key[1][key[2] - 1]]) for key, counts in found.items()}


def test_every_order_equals_filters_one_by_one(spark):
    prose = " ".join(f"word{n}" for n in range(60))
    texts = [prose, prose, prose + " #", prose.upper(), "same " * 70, "same " * 70, "A|B", "", None, "　 \t", prose * 2000, prose + " $", prose]
    documents = [(n, text, ["web", None, "", "books"][n % 4], "x") for n, text in enumerate(texts)] + [(None, prose, "web", "x")] * 2 + [(3, prose.upper(), "web", "x")]
    labels = [(0, 1, 0), (1, 1, 1), (2, None, 1), (4, 0, 1), (5, 1, None), (99, 1, 1)]
    cells = filter_audit.mask_cells(spark.createDataFrame(documents, DOCUMENTS), spark.createDataFrame(labels, LABELS))
    found = {tuple(r)[:3]: tuple(r)[3:] for r in filter_audit.audit_orders(cells).collect()}
    assert found == one_by_one(documents, labels)
    assert len(found) == 3 * 120 * 5


def test_no_documents(spark):
    cells = filter_audit.mask_cells(spark.createDataFrame([], DOCUMENTS), spark.createDataFrame([], LABELS))
    assert filter_audit.audit_orders(cells).count() == 0
