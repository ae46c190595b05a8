import hashlib

from pyspark.sql import functions as F

from tabcorpus.functions import jsonpath as J
from tabcorpus.functions.hashing import md5_mod, split_of_bucket
from tabcorpus.functions.paths import normalize, relative_to, resolve
from tabcorpus.functions.text import is_number_text, normalized_name, shard_number, slug
from tabcorpus.operators.provenance import corpus_digest


def test_split_buckets_known_answers(spark):
    df = spark.createDataFrame([("k10444",), ("k11383",), ("k48198",), ("k343",), ("k432",)], "k string")
    out = df.select("k", md5_mod(F.col("k"), 10000).alias("b")) \
            .withColumn("s", split_of_bucket(F.col("b"), 10000, 0.90, 0.05)).collect()
    got = {r.k: (r.b, r.s) for r in out}
    assert got == {"k10444": (8999, "train"), "k11383": (9000, "val"), "k48198": (9499, "val"),
                   "k343": (9500, "val"), "k432": (9501, "test")}


def test_split_bucket_equals_big_integer(spark):
    keys = [f"key-{i}" for i in range(500)]
    df = spark.createDataFrame([(k,) for k in keys], "k string")
    got = {r.k: r.b for r in df.select("k", md5_mod(F.col("k"), 10000).alias("b")).collect()}
    for k in keys:
        assert got[k] == int(hashlib.md5(k.encode()).hexdigest(), 16) % 10000


def test_location_identity_known_answer(spark):
    from tabcorpus.operators import catalog as C
    df = spark.createDataFrame([("/data/run", "shard_00001", 7, "{}")],
                               "root string, shard_relpath string, dataset_index bigint, record_json string")
    out = C.identity(df.withColumn("v", J.parse(F.col("record_json")))).first()
    assert out.dataset_id == "root_ce27e87ce2a2/shard_00001/dataset_000007_d4b00212e6fb"
    assert out.identity_key == out.dataset_id and not out.canonical


def test_corpus_digest_known_answer():
    assert corpus_digest("a" * 32, ["b" * 32]) == "22fe09bd1e6e9e093f9c0b6130a3605b"


def test_text_helpers(spark):
    rows = [(" 1.5 ", "  Hello \t World ", "My Data-Set!", "shard_00012"),
            ("1,5", "x", "___", "batch_3/shard_00012"),
            ("nan", "y", None, "shard_00015_2024"),
            (".5e3", "z", "Ünï", "shard_0001x")]
    df = spark.createDataFrame(rows, "n string, name string, s string, p string")
    out = df.select(is_number_text("n").alias("num"), normalized_name("name").alias("nn"),
                    slug(F.col("s")).alias("slug"), shard_number("p").alias("sid")).collect()
    assert [r.num for r in out] == [True, False, False, True]
    assert out[0].nn == "hello world"
    assert [r.slug for r in out] == ["my_data_set", "dataset", "dataset", "n"]
    assert [r.sid for r in out] == [12, 12, -1, -1]


def test_typed_json_reads(spark):
    docs = ['{"a": 24, "b": 24.0, "c": "24", "d": true, "e": "true", "f": null}']
    df = spark.createDataFrame([(d,) for d in docs], "t string").withColumn("v", J.parse(F.col("t")))
    v = F.col("v")
    r = df.select(J.get_int(v, "$.a").alias("a"), J.get_int(v, "$.b").alias("b"), J.get_int(v, "$.c").alias("c"),
                  J.get_bool(v, "$.d").alias("d"), J.get_bool(v, "$.e").alias("e"),
                  J.present(v, "$.f").alias("f_present"), J.present(v, "$.g").alias("g_present")).first()
    assert (r.a, r.b, r.c, r.d, r.e, r.f_present, r.g_present) == (24, None, None, True, None, True, False)


def test_strict_json(spark):
    # Made-up records: invalid literals, truncation and trailing text.
    docs = ['{"a": NaN}', '{"a": 1', '{"a": 1} x', '[]', '{"a": 1}']
    df = spark.createDataFrame([(d,) for d in docs], "t string")
    out = [r.ok for r in df.select(J.is_object(J.parse(F.col("t"))).alias("ok")).collect()]
    assert out == [False, False, False, False, True]


def test_paths(spark):
    df = spark.createDataFrame([("/data/corpora/r/shard_1/train.parquet",)], "p string")
    r = df.select(relative_to(F.col("p"), "/tmp/out/manifest").alias("rel")).first()
    assert r.rel == "../../../data/corpora/r/shard_1/train.parquet"
    back = df.select(resolve("/tmp/out/manifest", F.lit(r.rel)).alias("p")).first().p
    assert back == "/data/corpora/r/shard_1/train.parquet"
    assert df.select(normalize(F.lit("/a/./b/../c")).alias("n")).first().n == "/a/c"
