from __future__ import annotations

import random

from adlog.operators.linking import linked_devices
from tests.rows import blank_row, log_df


def _brute_force(groups: list[list[str]]) -> dict[str, str]:
    parent: dict[str, str] = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for g in groups:
        for x in g:
            parent.setdefault(x, x)
        for x in g[1:]:
            a, b = find(g[0]), find(x)
            if a != b:
                parent[max(a, b)] = min(a, b)
    members: dict[str, list[str]] = {}
    for x in parent:
        members.setdefault(find(x), []).append(x)
    return {x: min(ms) for ms in members.values() for x in ms}


def _rows_from(rng, n_rows, n_ids):
    rows, groups = [], []
    for _ in range(n_rows):
        k = rng.choice([0, 1, 1, 2, 3])
        values = {}
        for col in rng.sample(["imei", "mac", "idfa", "androidid", "openudid"], k):
            values[col] = f"d{rng.randint(0, n_ids)}"
        rows.append(blank_row(**values))
        prefixes = {"imei": "IM:", "idfa": "ID:", "mac": "MAC:", "androidid": "AD:", "openudid": "OP:"}
        groups.append([prefixes[c] + v.upper() for c, v in values.items()])
    return rows, [g for g in groups if g]


def test_matches_union_find(spark):
    rng = random.Random(3)
    for n_rows, n_ids in [(60, 40), (200, 300), (150, 20)]:
        rows, groups = _rows_from(rng, n_rows, n_ids)
        want = _brute_force(groups)
        got = {r.device_id: (r.person_key, r.group_size) for r in linked_devices(log_df(spark, rows)).collect()}
        assert {k: v[0] for k, v in got.items()} == want
        sizes = {}
        for k, root in want.items():
            sizes[root] = sizes.get(root, 0) + 1
        assert all(got[k][1] == sizes[want[k]] for k in want)


def test_long_chain_and_hub(spark):
    # IM:C000 - MAC:C001 - IM:C001 - MAC:C002 - ... - IM:C040: 81 ids in one chain.
    chain = [blank_row(imei=f"c{i:03d}", mac=f"c{i + 1:03d}") for i in range(40)]
    chain += [blank_row(imei=f"c{i:03d}", mac=f"c{i:03d}") for i in range(1, 41)]
    hub = [blank_row(idfa="00000000-0000-0000-0000-000000000000", imei=f"h{i}") for i in range(30)]
    got = {r.device_id: (r.person_key, r.group_size) for r in linked_devices(log_df(spark, chain + hub)).collect()}
    assert got["MAC:C040"] == ("IM:C000", 81)
    assert got["IM:C040"] == ("IM:C000", 81)
    assert got["IM:H7"] == ("ID:00000000-0000-0000-0000-000000000000", 31)


def test_linked_user_tags_matches_brute_force(spark):
    from adlog.operators.tags import event_tags, linked_user_tags, user_tags

    rng = random.Random(11)
    rows, _ = _rows_from(rng, 120, 60)
    for row in rows:
        row["client"] = rng.choice([1, 2, 5])
        row["provincename"] = rng.choice(["", "P1", "P2"])
    log = log_df(spark, rows)
    got = {
        (r.person_key, r.tag): r.weight
        for r in linked_user_tags(
            user_tags(event_tags(log, families=["os", "province"])), linked_devices(log)
        ).collect()
    }

    prefixes = {"imei": "IM:", "idfa": "ID:", "mac": "MAC:", "androidid": "AD:", "openudid": "OP:"}
    order = ["imei", "idfa", "mac", "androidid", "openudid"]
    ids_of = [[prefixes[c] + row[c].upper() for c in order if row[c]] for row in rows]
    person = _brute_force([ids for ids in ids_of if ids])
    os_tags = {1: "D00010001", 2: "D00010002"}
    want: dict[tuple[str, str], int] = {}
    for row, ids in zip(rows, ids_of):
        if not ids:
            continue
        tags = {os_tags.get(row["client"], "D00010004")}
        if row["provincename"]:
            tags.add("ZP" + row["provincename"])
        for tag in tags:
            key = (person[ids[0]], tag)
            want[key] = want.get(key, 0) + 1
    assert got == want


def test_group_sizes_are_not_counted_in_vain(spark):
    links = linked_devices(log_df(spark, [blank_row(imei="a", mac="b"), blank_row(imei="c")]))
    count = "count(1)"
    assert count in links._jdf.queryExecution().optimizedPlan().toString()
    assert count not in links.select("device_id", "person_key")._jdf.queryExecution().optimizedPlan().toString()
