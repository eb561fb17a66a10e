import zlib

from sprocket.llm.shards import kd_shards


def test_shards_are_even_whole_and_numbered(spark):
    rows = [(i, ("abc" * (i % 37)) if i % 3 else "the same", i % 5) for i in range(3000)] + [(None, None, None), (7, "x", 1), (7, "x", 1)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang int")
    found = kd_shards(df, ["lang"], shards=5).collect()
    assert sorted((r.doc_id is None, r.doc_id, r.size, r.text_crc32) for r in found) == sorted((i is None, i, len(t or "") + 1, zlib.crc32((t or "").encode())) for i, t, _ in rows)
    sizes = [sum(r.size for r in found if r.shard == s) for s in range(5)]
    assert max(sizes) - min(sizes) < 0.01 * sum(sizes)
    for s in range(5):
        assert sorted(r.slot for r in found if r.shard == s) == list(range(sum(r.shard == s for r in found)))


def test_target_size_and_empty_table(spark):
    df = spark.createDataFrame([(i, "0123456789" * 10) for i in range(64)], "doc_id long, text string")
    found = kd_shards(df, ["doc_id"], target_bytes=101 * 16).groupBy("shard").count().collect()
    assert sorted(map(tuple, found)) == [(shard, 16) for shard in range(4)]
    assert kd_shards(df.limit(0), ["doc_id"], shards=4).count() == 0
