import random
import struct

from pyspark.sql import functions as F

from spendlens.operators import outcomes


def murmur3_bytes(data: bytes, seed: int = 42) -> int:
    """Spark's 32-bit Murmur3 of a byte string: trailing bytes are mixed one at a time."""
    def mix_k(k):
        k = (k * 0xCC9E2D51) & 0xFFFFFFFF
        k = ((k << 15) | (k >> 17)) & 0xFFFFFFFF
        return (k * 0x1B873593) & 0xFFFFFFFF

    def mix_h(h, k):
        h ^= k
        h = ((h << 13) | (h >> 19)) & 0xFFFFFFFF
        return (h * 5 + 0xE6546B64) & 0xFFFFFFFF

    h = seed
    whole = len(data) - len(data) % 4
    for i in range(0, whole, 4):
        h = mix_h(h, mix_k(struct.unpack("<I", data[i:i + 4])[0]))
    for b in data[whole:]:
        signed = b - 256 if b > 127 else b
        h = mix_h(h, mix_k(signed & 0xFFFFFFFF))
    h ^= len(data)
    h ^= h >> 16
    h = (h * 0x85EBCA6B) & 0xFFFFFFFF
    h ^= h >> 13
    h = (h * 0xC2B2AE35) & 0xFFFFFFFF
    h ^= h >> 16
    return h - (1 << 32) if h >= (1 << 31) else h


def test_hash_matches_known_examples(spark):
    df = spark.createDataFrame([("1000000004",), ("1234567890",)], "npi string")
    got = {r["npi"]: r for r in df.select("npi", F.hash("npi").alias("h"), outcomes.split_bucket().alias("b")).collect()}
    assert got["1000000004"]["h"] == -862895241 and got["1000000004"]["b"] == 59
    assert got["1234567890"]["b"] == 22
    assert murmur3_bytes(b"1000000004") == -862895241


def test_hash_matches_byte_level_definition(spark):
    rnd = random.Random(3)
    ids = ["".join(rnd.choice("0123456789abcé") for _ in range(rnd.randint(0, 13))) for _ in range(300)]
    df = spark.createDataFrame([(i,) for i in ids], "npi string")
    for r in df.select("npi", F.hash("npi").alias("h")).collect():
        assert r["h"] == murmur3_bytes(r["npi"].encode("utf-8"))


def test_split_is_disjoint_complete_repeatable(spark):
    df = spark.createDataFrame([(str(i),) for i in range(200)], "npi string")
    a = {r["npi"]: r["part"] for r in outcomes.hash_split(df).collect()}
    b = {r["npi"]: r["part"] for r in outcomes.hash_split(df.orderBy(F.desc("npi"))).collect()}
    assert a == b and len(a) == 200
    assert set(a.values()) == {"train", "test"}
    one = outcomes.hash_split(df.where("npi = '7'")).first()["part"]
    assert one == a["7"]


def test_split_summary(spark):
    df = spark.createDataFrame([("a", "train", 1), ("b", "test", 1), ("c", "test", 0)], "npi string, part string, label int")
    got = outcomes.split_summary(df).first()
    assert (got["n_train"], got["n_test"], got["test_positive_rate"]) == (1, 2, 0.5)
    none = outcomes.split_summary(df.where("part = 'train'")).first()
    assert none["test_positive_rate"] is None
