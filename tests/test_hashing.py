from pyspark.sql import functions as F

from vaultline.functions import hashing as H

KNOWN = {
    "": -3162216497309240828,
    "user_service": 2741152449000480201,
    "order_service": -3244914505449247082,
    "logistics_service": -2314346124851157175,
    "SKU-1": 3570863663181981500,
    "Склад-1": -8620209905174836416,
    "00000000-0000-0000-0000-000000000001": -3934587039931422528,
}


def test_hash_key_vectors(spark):
    rows = [(k,) for k in KNOWN] + [(None,)]
    got = {r["s"]: r["h"] for r in spark.createDataFrame(rows, "s string")
           .select("s", H.hash_key("s").alias("h")).collect()}
    for k, v in KNOWN.items():
        assert got[k] == v
    assert got[None] is None


def test_link_hash_key_sorted_by_hub(spark):
    df = spark.createDataFrame([("00000000-0000-0000-0000-000000000001", "SKU-1"), (None, "SKU-1")], "o string, p string")
    out = df.select(H.link_hash_key({"hub_product": "p", "hub_order": "o"}).alias("k")).collect()
    assert out[0]["k"] == 4270240118340210470
    assert out[1]["k"] is None


def test_delimited_hash_diff(spark):
    df = spark.createDataFrame([(["x"],)], "a array<string>")
    row = df.select(
        H.delimited_text(F.array(F.lit(None).cast("string"), F.lit(""), F.lit("a"), F.lit(None).cast("string"),
                                 F.lit("b"))).alias("t1"),
        H.delimited_text(F.array(F.lit("a"), F.lit(None).cast("string"))).alias("t2"),
        H.delimited_hash_diff(F.array(F.lit(None).cast("string"), F.lit(""))).alias("h")).first()
    assert row["t1"] == "a||b"
    assert row["t2"] == "a|"
    assert row["h"] == KNOWN[""]


def test_typed_hash_collapses_on_null(spark):
    df = spark.createDataFrame([(1, "x"), (None, "x")], "a int, b string")
    out = [r["h"] for r in df.select(H.typed_satellite_hash(["a", "b"]).alias("h")).collect()]
    assert out[1] == KNOWN[""]
    assert out[0] != KNOWN[""]


def test_hash_diff_distinguishes_null_empty_and_order(spark):
    df = spark.createDataFrame([(None, "a"), ("", "a"), ("null", "a"), ("a", None)], "x string, y string")
    hs = [r["h"] for r in df.select(H.hash_diff(["x", "y"], False).alias("h")).collect()]
    assert len(set(hs)) == 4
    flag = df.select(H.hash_diff(["x", "y"], True).alias("h")).collect()[0]["h"]
    assert flag != hs[0]


def test_sql_functions_match_columns(spark):
    H.register_sql_functions(spark, ["user_service", "order_service"])
    row = spark.sql("SELECT hash_key('SKU-1') a, delimited_hash_diff(array(NULL, '', 'a', NULL, 'b')) b, "
                    "hash_key('a||b') c, get_source_id('user_service') d, get_source_id('nope') e, "
                    "typed_satellite_hash(array('1', NULL)) f").first()
    assert row["a"] == KNOWN["SKU-1"]
    assert row["b"] == row["c"]
    assert row["d"] == KNOWN["user_service"]
    assert row["e"] is None
    assert row["f"] == KNOWN[""]
