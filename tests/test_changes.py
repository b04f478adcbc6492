import json
import random

from pyspark.sql import functions as F

from tidewater.functions.times import archive_key
from tidewater.operators import changes as ch

MESSAGE_DDL = "message_id string, publish_time timestamp, ordering_key string, data binary"


def envelope(op, after, before, lsn, ts_ms, table="accounts", name="src"):
    return {"payload": {"before": before, "after": after, "op": op,
                        "source": {"name": name, "table": table, "ts_ms": ts_ms, "lsn": lsn}}}


def messages(spark, payloads):
    rows = []
    for i, p in enumerate(payloads):
        data = p if isinstance(p, (bytes, type(None))) else json.dumps(p).encode()
        rows.append((f"m{i:03d}", None, None, data))
    return spark.createDataFrame(rows, MESSAGE_DDL)


ADA = envelope("c", {"id": 1, "name": "Ada"}, None, 10, 1704153599999)
ONEIL = envelope("c", {"id": 2, "name": "O'Neil"}, None, 11, 1704153599999)
DELETE = envelope("d", None, {"id": 1, "name": "Ada"}, 12, 1704153600000)


def test_flatten_keeps_image_name_and_metadata(spark):
    log = ch.changelog(messages(spark, [ADA, ONEIL, DELETE, ADA]))
    rows = {r["lsn"]: r for r in log.collect()}
    assert set(rows) == {10, 11, 12}
    assert rows[10]["row_name"] == "Ada" and rows[10]["name"] == "src" and rows[10]["table"] == "accounts"
    assert rows[11]["row_name"] == "O'Neil"
    assert rows[12]["op"] == "d" and rows[12]["id"] == 1
    assert log.columns == ch.CHANGELOG_COLUMNS


def test_archive_key_days_are_utc(spark):
    log = ch.changelog(messages(spark, [ADA, DELETE]))
    keys = {r["lsn"]: r["k"] for r in log.select("lsn", archive_key(F.col("table"), F.col("ts_ms")).alias("k")).collect()}
    assert keys[10] == "accounts/2024/01/01/1704153599999.json"
    assert keys[12] == "accounts/2024/01/02/1704153600000.json"
    days = {r["lsn"]: str(r["change_day"]) for r in ch.with_change_time(log).collect()}
    assert days == {10: "2024-01-01", 12: "2024-01-02"}


def test_reject_reasons_in_order(spark):
    # Made-up payloads, one per failure kind.
    single = b"{'payload':{'before':null,'after':{'id':7,'name':'x'},'op':'u','source':{'table':'accounts','lsn':5,'ts_ms':1}}}"
    no_lsn = json.dumps(envelope("u", {"id": 1}, None, None, 1)).encode()
    bad_op = json.dumps(envelope("x", {"id": 1}, None, 3, 1)).encode()
    batch = [None, b"", b"\xe9\xff{}", b"{bad", b'{"payload":{"op":"c"', b"[1,2]", no_lsn, bad_op, single]
    df = ch.classify_messages(messages(spark, batch))
    got = [r["reason"] for r in df.orderBy("message_id").collect()]
    assert got == ["null", "empty", "utf8", "json", "json", "json", "envelope", "envelope", None]


def test_single_quoted_and_big_decimals(spark):
    # Made-up balance with 20 integer digits.
    raw = b"{'payload':{'before':null,'after':{'id':9,'balance':12345678901234567890.96},'op':'r'," \
          b"'source':{'table':'accounts','lsn':77,'ts_ms':5}}}"
    row = ch.changelog(messages(spark, [raw])).first()
    assert str(row["balance"]) == "12345678901234567890.96"


def test_state_and_history_match_brute_force(spark):
    rnd = random.Random(7)
    changes = []
    lsn = 0
    alive = set()
    for _ in range(400):
        key = 4242 if rnd.random() < 0.4 else rnd.randint(1, 30)
        lsn += rnd.randint(1, 5)
        op = "d" if key in alive and rnd.random() < 0.1 else ("u" if key in alive else "c")
        alive.discard(key) if op == "d" else alive.add(key)
        changes.append((key, lsn, op, 1000 * lsn, f"v{lsn}"))
    df = spark.createDataFrame(changes, "id long, lsn long, op string, ts_ms long, name string")
    state = {r["id"]: r["lsn"] for r in ch.apply_change_log(df, "id", "lsn", ["name"]).collect()}
    last = {}
    for key, l, op, _, _ in sorted(changes, key=lambda c: c[1]):
        last[key] = (l, op)
    assert state == {k: l for k, (l, op) in last.items() if op != "d"}
    # Every key is split over many buckets.
    hist = ch.row_history(df).select("id", "lsn", F.unix_millis("valid_to").alias("to")).collect()
    expect = {}
    by_key = {}
    for c in sorted(changes, key=lambda c: c[1]):
        by_key.setdefault(c[0], []).append(c)
    for key, rows in by_key.items():
        for i, c in enumerate(rows):
            if c[2] != "d":
                expect[(key, c[1])] = rows[i + 1][3] if i + 1 < len(rows) else None
    assert {(r["id"], r["lsn"]): r["to"] for r in hist} == expect


def test_decode_status(spark):
    df = messages(spark, [None, b"", b"\xe9\xff", "ok".encode()])
    got = [r[0] for r in df.orderBy("message_id").select(ch.decode_status(F.col("data"))).collect()]
    assert got == ["null", "empty", "invalid", "ok"]


def test_json_infer_scan_from_text_column(spark):
    from tidewater.sources.files import json_infer_scan

    # Made-up records of two shapes; the second adds a field later.
    df = spark.createDataFrame([("{'id': 1, 'amt': 12345678901234567890.10}",), ('{"id": 2, "tier": "gold"}',)], "text string")
    out = json_infer_scan(spark, df)
    rows = {r["id"]: r for r in out.collect()}
    assert set(out.columns) == {"id", "amt", "tier"}
    assert str(rows[1]["amt"]) == "12345678901234567890.10" and rows[1]["tier"] is None
    assert rows[2]["tier"] == "gold"


def test_fields_of_another_type_do_not_reject_a_change(spark):
    # Made-up envelopes: drifted types, and one with text after the object.
    def envelope(image, source=()):
        return json.dumps({"payload": {"before": None, "after": image, "op": "u", "ts_ms": 1,
                                       "source": {"table": "accounts", "lsn": 5, **dict(source)}}})

    texts = [envelope({"id": "42", "name": "y"}), envelope({"id": 1, "updated_at": 1.5}),
             envelope({"id": 1, "balance": "n/a"}), envelope({"id": 1}, {"txId": "abc"}), envelope({"id": 1}) + " tail"]
    rows = spark.createDataFrame([(i, bytearray(t.encode())) for i, t in enumerate(texts)], "message_id int, data binary")
    found = {r.message_id: r.reason for r in ch.classify_messages(rows).collect()}
    assert found == {0: None, 1: None, 2: None, 3: None, 4: "json"}


def test_positions_are_those_of_valid_changes(spark):
    # Made-up envelopes: drifted types, row images that are no objects, and what is no change.
    odd = [{"id": "42", "balance": "n/a"}, {"id": 1, "updated_at": 1.5}, 5, "text", [1], None, {}]
    batch = messages(spark, [ADA, DELETE, b"", b"{bad", b"[1]", b"{}", b'{"payload":1}', json.dumps(ONEIL).encode() + b" tail",
                             *[envelope("u", image, image, 20 + n, n) for n, image in enumerate(odd)],
                             envelope("u", {"id": 1}, None, None, 1), envelope("x", {"id": 1}, None, 3, 1)])
    found = ch.change_positions(batch)
    columns = ["message_id", "text", "table", "lsn", "op", "ts_ms"]
    assert sorted(found.select(columns).collect()) == sorted(ch.valid_changes(batch).select(columns).collect())
    assert found.count() == 2 + len(odd)
    assert "balance" not in found._jdf.queryExecution().optimizedPlan().toString()
