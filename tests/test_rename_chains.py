import random

from cellmirror.plans.changes import rename_chains


def _walk(edges):
    """Brute force: from every old key, repeatedly take the next edge by seq."""
    out = {}
    for start in {(e[0], e[1], e[2]) for e in edges}:
        ns, t, key = start
        seq, hops, last = None, 0, None
        while True:
            options = [e for e in edges if (e[0], e[1], e[2]) == (ns, t, key) and (seq is None or e[4] > seq)]
            if not options:
                break
            e = min(options, key=lambda x: x[4])
            key, seq, hops, last = e[3], e[4], hops + 1, e[5]
        out[start] = (key, hops, last)
    return out


def test_chains_match_a_brute_force_walk(spark, tmp_path):
    rnd = random.Random(11)
    keys = [bytes([k]) for k in range(8)]
    # made-up renames with cycles and repeated keys
    edges = []
    for seq in rnd.sample(range(1000), 60):
        a, b = rnd.sample(keys, 2)
        edges.append(("ns", rnd.choice(["t1", "t2"]), a, b, seq, f"r{seq}"))
    df = spark.createDataFrame(edges, "namespace string, table_name string, key binary, to binary, seq long, record_id string")
    got = {
        (r.namespace, r.table_name, bytes(r.start_key)): (bytes(r.final_key), r.hops, r.last_record_id)
        for r in rename_chains(df, str(tmp_path / "chains")).collect()
    }
    assert got == _walk(edges)
