"""Misspelt labels on made-up labels, against every single edit."""

import random
from collections import Counter

from pricestar.operators.quality import misspelt_labels


def one_edit_apart(a: str, b: str) -> bool:
    if abs(len(a) - len(b)) == 1:
        short, long = sorted((a, b), key=len)
        return any(long[:i] + long[i + 1:] == short for i in range(len(long)))
    if len(a) != len(b):
        return False
    at = [i for i in range(len(a)) if a[i] != b[i]]
    return len(at) == 1 or (len(at) == 2 and at[1] == at[0] + 1 and a[at[0]] == b[at[1]] and a[at[1]] == b[at[0]])


def test_every_kind_of_edit(spark):
    draw = random.Random(3)
    labels = {"".join(draw.choices("abé", k=draw.randint(0, 5))): draw.choice([1, 2, 5, 10, 40]) for _ in range(150)}
    rows = [(label.upper() if k % 2 else f" {label}",) for label, n in labels.items() for k in range(n)] + [(None,)]
    counts = Counter(r[0].strip().lower() for r in rows if r[0] is not None)
    want = {}
    for label, n in counts.items():
        better = [(-m, other) for other, m in counts.items() if m >= 5 * n and one_edit_apart(label, other)]
        if better:
            want[label] = (min(better)[1], n)
    frame = spark.createDataFrame(rows, "name string")
    got = {r["misspelt"]: (r["suggestion"], r["n_rows"]) for r in misspelt_labels(frame, ["name"], 5).collect()}
    assert got == want and len(got) > 20
