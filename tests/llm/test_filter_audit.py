"""The audit of filter orders, against running the filters one after the other in every order."""

import itertools
import random
import string

from quarry.llm import filter_audit

SCHEMA = "doc_id long, text string, source string, part string, failed string, step int"


def _fails(rows, i):
    doc, text, _ = rows[i]
    text = text or ""
    words = [w for w in "".join(" " if c in " \t\n\v\f\r" else c for c in text).split(" ") if w]
    capitals = sum(c in string.ascii_uppercase for c in text)
    copy = doc is not None and any(d is not None and d < doc and (t or "") == text for d, t, _ in rows)
    return {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * capitals > 2 * len(text), "D": any(c in "#$%&*|" for c in text), "E": copy}


def _expected(rows, labels):
    fails = [_fails(rows, i) for i in range(len(rows))]
    out = {}
    for part in {s or "" for _, _, s in rows}:
        own = [i for i, r in enumerate(rows) if (r[2] or "") == part]
        removed_by, found = dict.fromkeys("ABCDE", 0), {}
        for order in itertools.permutations("ABCDE"):
            left = own
            for step, letter in enumerate(order, 1):
                failing = [i for i in own if fails[i][letter]]
                gone = [i for i in left if fails[i][letter]]
                left = [i for i in left if not fails[i][letter]]
                removed_by[letter] += len(gone)
                found["".join(order), step] = [
                    len(left), len(gone), len(failing) - len(gone),
                    sum(sum(fails[i].values()) == 1 for i in failing),
                    *[sum(any(d == rows[i][0] and label[flag] == 1 for d, *label in labels
                              if d is not None) for i in gone) for flag in (0, 1)]]
        for (order, step), totals in found.items():
            out[part, order, step, order[step - 1]] = (*totals, removed_by[order[step - 1]])
    return out


def test_totals_match_running_every_order(spark):
    rng = random.Random(5)
    words = ["".join(rng.choices(string.ascii_lowercase + "é", k=5)) for _ in range(400)]
    rows = []
    for i in range(60):
        text = " ".join(rng.choices(words[:rng.choice([20, 400])], k=rng.choice([3, 190, 210, 450])))
        text += rng.choice(["", "", " 5%", " | x"]) + rng.choice(["", "", " LOUD" * 30])
        rows.append((i, text, rng.choice(["a", "b", "", None])))
    # Copies, one of them of a smaller id in another source, repeated rows, rows without an id.
    rows += [(70 + i, rows[i][1], "b") for i in range(12)] + rows[:2] + [(70, rows[0][1], "b")]
    rows += [(None, rows[0][1], "a"), (None, None, "a"), (90, None, None), (91, "", "a"),
             (92, " \t\v\f\r\n", "a"), (93, " " * 300, "b"), (94, "w" * 20000 + " A", "b")]
    labels = [(i, int(i % 3 == 0), int(i % 7 == 0)) for i in range(0, 95, 2)]
    labels += [(4, 1, None), (6, None, 1), (None, 1, 1), (999, 1, 1)]
    documents = spark.createDataFrame([(*r, "own", "own", 1) for r in rows], SCHEMA).repartition(4)
    marks = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    got = filter_audit.audit_filters(filter_audit.failed_filters(documents), marks)
    assert got.columns == ["part", "filter_order", "step", "filter", *filter_audit.TOTALS]
    found = {tuple(r[:4]): tuple(r[4:]) for r in got.collect()}
    assert found == _expected(rows, labels)


def test_no_documents_give_no_totals(spark):
    documents = spark.createDataFrame([], SCHEMA)
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_audit.audit_filters(filter_audit.failed_filters(documents), labels).count() == 0
