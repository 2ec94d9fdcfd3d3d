from collections import Counter

import pytest
import regex
from revlens.plans import places as PL
from tests import brute
from tests.compare import rows_of_spark

SPACE = regex.compile(r"[ \t\n\x0b\f\r\p{Z}]+")


def norm(value):
    if value is None or value.startswith("沒有標示"):
        return None
    out = SPACE.sub("", value.strip()).lower()
    return out or None


def brute_groups(rows):
    nodes = sorted({(r["batch_id"], r["place_no"], r["name"], r["address"]) for r in rows},
                   key=lambda n: (n[0], n[1], str(n[2]), str(n[3])))
    parent = list(range(len(nodes)))

    def find(i):
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    first = {}
    for i, (_, _, name, address) in enumerate(nodes):
        for key in (("n", norm(name)), ("a", norm(address))):
            if key[1] is None:
                continue
            if key in first:
                parent[find(i)] = find(first[key])
            else:
                first[key] = i
    label = {}
    for i, (b, p, _, _) in enumerate(nodes):
        root = find(i)
        label[root] = min(label.get(root, b * 1000000 + p), b * 1000000 + p)
    return Counter((b, p, name, label[find(i)]) for i, (b, p, name, _) in enumerate(nodes))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_linked_groups_match_union_find(spark, data_root, scale):
    data_dir = str(data_root / scale)
    got = Counter(rows_of_spark(PL.link_places_across_batches(spark, data_dir)))
    assert got == brute_groups(brute.table(data_dir, "place_info"))
