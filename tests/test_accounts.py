"""Account histories, the ledger, erasure and compaction against plain versions, on rows made up for the tests."""

from __future__ import annotations

import collections
import datetime
import hmac
import json
import random

import pytest
from pyspark.sql import functions as F

from nextaction.functions.messages import EVENT_FIELDS, MESSAGE_SCHEMA
from nextaction.operators import histories, ledger, running, upsert
from nextaction.operators.cards import SHIPPED_RULES
from nextaction.operators.decide import decide_messages, parsed_messages
from nextaction.operators.running import with_running
from nextaction.plans import accounts
from nextaction.sources import tables
from nextaction.sources.streams import run_to_end
from nextaction.sources.tables import CARD_EVENT_SCHEMA, SCORE_SCHEMA
from nextaction.streaming.archive import read_archive, start_archive

START = datetime.datetime(2026, 3, 2, tzinfo=datetime.timezone.utc)


def message(n: int, seconds: float, key: bytes | None = None, raw: bytes | None = None, **event) -> tuple:
    value = raw if raw is not None else json.dumps(event).encode()
    return key, value, "t", n % 3, n, START + datetime.timedelta(seconds=seconds), 0


@pytest.fixture(autouse=True)
def small_accounts_are_cut(monkeypatch):
    """Time slices are for accounts with many rows; here they are used for all."""
    monkeypatch.setattr(running, "LARGE_ROWS", 1)


@pytest.fixture(scope="module")
def disputes(spark):
    """A hot account with hundreds of openings and closings, many at one instant, and retries of some."""
    draw, rows = random.Random(5), []
    for n in range(900):
        account = "hot" if n % 3 else draw.choice(["b", "c", None])
        kind = draw.choice(["CASE_CREATED", "CASE_CLOSED", "CASE_CLOSED", "CASE_CREATED", "CASE_REOPENED"])
        at = draw.randrange(40) * 600 if n % 2 else draw.random() * 30_000
        rows.append(message(n, at, eventId=f"e{n}", customerAccountNumber=account, eventCategory="DISPUTES", eventValue=kind))
    rows += [(*r[:4], r[4] + 5000, r[5] + datetime.timedelta(hours=1), 0) for r in rows[::7]]
    return spark.createDataFrame(rows, MESSAGE_SCHEMA), rows


def test_disputes_close_first_in_first_out(disputes):
    df, rows = disputes
    seen, waiting, want = set(), collections.defaultdict(collections.deque), {}
    for row in sorted(rows, key=lambda r: (r[5], r[2], r[3], r[4])):
        event = json.loads(row[1])
        if event["eventId"] in seen:
            continue
        seen.add(event["eventId"])
        account = event["customerAccountNumber"]
        if account and event["eventValue"] == "CASE_CREATED":
            want[event["eventId"]] = [account, row[5], None, None, None]
            waiting[account].append(event["eventId"])
        elif account and event["eventValue"] == "CASE_CLOSED" and waiting[account]:
            opened = want[waiting[account].popleft()]
            opened[2:] = event["eventId"], row[5], int((row[5] - opened[1]).total_seconds())
    fields = ("eventId", "customerAccountNumber", "eventCategory", "eventValue")
    got = histories.followed_disputes(parsed_messages(df, histories.ARRIVAL, fields)).select(
        "eventId", "customerAccountNumber", F.unix_micros("opened_at"), "closed_by", F.unix_micros("closed_at"), "open_seconds"
    )
    micros = lambda t: t and (t - START) // datetime.timedelta(microseconds=1) + int(START.timestamp()) * 1_000_000
    assert {r[0]: list(r[1:]) for r in got.collect()} == {k: [a, micros(o), b, micros(c), s] for k, (a, o, b, c, s) in want.items()}
    assert sum(v[2] is not None for v in want.values()) > 200


def test_running_totals_over_many_slices(spark):
    draw = random.Random(2)
    rows = [(draw.choice(["a", None]), START + datetime.timedelta(seconds=draw.randrange(5000)), draw.randrange(-5, 5)) for _ in range(400)]
    df = spark.createDataFrame(rows, "account string, at timestamp, step int")
    got = with_running(df, "account", ["at"], seconds=60, total=(F.sum, F.col("step")), lowest=(F.min, F.col("step"))).collect()
    assert len(got) == len(rows)
    plain = spark.createDataFrame(rows, df.schema).collect()
    for r in got:
        upto = [x.step for x in plain if x.account == r.account and x.at <= r.at]
        assert (r.total, r.lowest) == (sum(upto), min(upto))


@pytest.mark.parametrize("least", [1, 300, 10_000])
def test_running_totals_do_not_depend_on_slices(spark, monkeypatch, least):
    """All accounts cut, only those with many rows (the null one and "a"), or none."""
    monkeypatch.setattr(running, "LARGE_ROWS", least)
    draw = random.Random(3)
    rows = [(draw.choice(["a", "a", "a", None, None, None, "b"]), START + datetime.timedelta(seconds=draw.randrange(300) * 10), draw.choice([None, 1, 2])) for _ in range(900)]
    df = spark.createDataFrame([*rows, ("a", None, 1)], "account string, at timestamp, step int")
    plain = df.where("at is not null").collect()
    for together in (True, False):
        got = with_running(df, "account", ["at"], seconds=60, same_instant=together, total=(F.sum, F.coalesce("step", F.lit(0))), most=(F.max, F.col("step"))).collect()
        assert len(got) == len(rows)
        for r in got:
            upto = [x.step for x in plain if x.account == r.account and (x.at < r.at or together and x.at == r.at)]
            assert r.total == (sum(s or 0 for s in upto) if upto else None)
            assert r.most == max((s for s in upto if s), default=None)


def test_small_accounts_are_shuffled_whole(spark, monkeypatch):
    """The only joins are those that find the large accounts; totals of slices are not joined back to rows."""
    monkeypatch.undo()
    rows = [message(n, n * 5000, eventId=f"e{n}", customerAccountNumber=f"a{n % 40}", eventCategory="DISPUTES", eventValue="CASE_CREATED") for n in range(400)]
    fields = ("eventId", "customerAccountNumber", "eventCategory", "eventValue")
    found = histories.account_features(parsed_messages(spark.createDataFrame(rows, MESSAGE_SCHEMA), histories.ARRIVAL, fields))
    assert {r.eventId: (r.earlier_events, r.disputes) for r in found.collect()} == {f"e{n}": (n // 40, n // 40) for n in range(400)}
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    joins = [line for line in plan.splitlines() if "Join" in line]
    assert joins and all("strategy=broadcast" in line for line in joins)


def test_history_of_odd_events(spark):
    """Events without an account, at one instant, exactly a day apart, and delivered again."""
    day = 86_400
    rows = [
        message(0, 0, eventId="a0", customerAccountNumber="a"), message(1, 0, eventId="a1", customerAccountNumber="a"),
        message(2, day - 0.000001, eventId="a2", customerAccountNumber="a"), message(3, day, eventId="a3", customerAccountNumber="a"),
        message(4, 50, eventId="n0"), message(5, 60, eventId="n1"), message(6, 70, eventId="a0", customerAccountNumber="a"),
        message(7, 70, customerAccountNumber="a"), message(8, 80, eventId="", customerAccountNumber=""), message(9, 90, raw=b""),
    ]
    fields = ("eventId", "customerAccountNumber", "eventCategory", "eventValue")
    found = histories.account_features(parsed_messages(spark.createDataFrame(rows, MESSAGE_SCHEMA), histories.ARRIVAL, fields)).collect()
    assert {r.eventId: (r.earlier_events, r.last_day_events, r.seconds_since_last) for r in found} == {
        "a0": (0, 0, None), "a1": (0, 0, None), "a2": (2, 2, day - 1), "a3": (3, 1, 0), "n0": (0, 0, None), "n1": (0, 0, None), "": (0, 0, None)
    }
    assert len(found) == 7


def test_declines_a_day_apart_do_not_count_together(spark):
    # Event ids whose score is below 25, found by trying.
    ids = [r.id for r in spark.range(400).select(F.concat(F.lit("d"), F.col("id").cast("string")).alias("id")).collect()]
    at = [0, 10, 86400, 86400, 86405, 86409.999999, 86410, 200_000] * 50
    df = spark.createDataFrame([message(n, s, eventId=i, customerAccountNumber="a", eventCategory="CC_TRANSACTION") for n, (i, s) in enumerate(zip(ids, at))], MESSAGE_SCHEMA)
    decided = decide_messages(df, SHIPPED_RULES, keep=histories.ARRIVAL, fields=("eventId", "customerAccountNumber"))
    declines = {r.eventId: r.timestamp for r in decided.where("nextEvent = 'CC_PAYMENT_DECLINED'").collect()}
    day = datetime.timedelta(days=1)
    want = {i: sum(t - day < o <= t for o in declines.values()) for i, t in declines.items()}
    got = {r.eventId: r.recent_declines for r in histories.rapid_declines(decided, least=3).collect()}
    assert got == {i: n for i, n in want.items() if n >= 3} and len(got) > 20


@pytest.fixture(scope="module")
def customer_tables(spark, tmp_path_factory):
    """A folder in which the account 4000000000123 hides in many ways."""
    folder, account = str(tmp_path_factory.mktemp("tables")), "4000000000123"
    hidden = b'{"eventId":"x5","customerAccountNumber":"\\u0034000000000123"}'
    rows = [
        message(0, 0, eventId="x0", customerAccountNumber=account), message(1, 1, eventId="x1", customerAccountNumber="5"),
        message(2, 2, key=account.encode(), eventId="x2"), message(3, 3, raw=f'{{"eventId":"x3","note":"re {account}1'.encode()),
        message(4, 4, raw=None, eventId="x0"), message(5, 5, raw=hidden), (None, None, "t", 0, 6, START, 0), (b"", b"", "t", 0, 7, START, 0),
    ]
    spark.createDataFrame(rows, MESSAGE_SCHEMA).write.parquet(f"{folder}/event_messages.parquet")
    event = dict.fromkeys(EVENT_FIELDS)
    landed = [{**event, "eventId": "x1", "eventSource": f"a {account}"}, {**event, "eventId": "x8", "customerAccountNumber": account}, event]
    spark.createDataFrame([(*e.values(), "f", START) for e in landed], CARD_EVENT_SCHEMA).write.parquet(f"{folder}/card_events.parquet")
    scores = [(i, 5, "s", START) for i in ("x0", "x1", "x2", "x5", "x8", "other")]
    spark.createDataFrame(scores, SCORE_SCHEMA).write.parquet(f"{folder}/event_scores.parquet")
    return folder, account


def test_an_erased_account_is_gone_from_all_tables(spark, customer_tables, tmp_path):
    folder, account = customer_tables
    first, second, none = (str(tmp_path / name) for name in ("first", "second", "none"))
    assert sorted(r.offset for r in accounts.erase_account(spark, folder, account, first).collect()) == [1, 4, 6, 7]
    assert [r.eventId for r in tables.card_events(spark, first).collect()] == [None]
    # x0 and x1 are also carried by rows that stay; x2, x5 and x8 are not.
    assert sorted(r.eventId for r in tables.event_scores(spark, first).collect()) == ["other", "x0", "x1"]
    assert accounts.erase_account(spark, first, account, second).count() == 4
    assert accounts.erase_account(spark, folder, "9999999999999", none).count() == 8
    assert tables.event_scores(spark, none).count() == 6


def test_ledger_side_tables(spark, odd, tmp_path):
    found = accounts.unified_event_ledger(spark, odd, str(tmp_path / "out"))
    read = lambda name: spark.read.parquet(str(tmp_path / "out" / name))
    rows = tables.messages(spark, odd).count() + tables.card_events(spark, odd).count()
    assert found.agg(F.sum("deliveries")).first()[0] + read("quarantine").count() == rows
    several = {r.eventId: r.versions for r in found.where("versions > 1").collect()}
    assert several and dict(collections.Counter(r.eventId for r in read("conflicts").collect())) == several


def test_ledger_reads_its_input_once(spark, odd, tmp_path, monkeypatch):
    plans, kept = {}, lambda: set(spark.sparkContext._jsc.getPersistentRDDs())

    def planned(name: str, step):
        def run(*given):
            plans[name] = (found := step(*given))._jdf.queryExecution().executedPlan().toString()
            return found

        return run

    for name in ("event_versions", "conflicting_versions"):
        monkeypatch.setattr(ledger, name, planned(name, getattr(ledger, name)))
    before = kept()
    accounts.unified_event_ledger(spark, odd, str(tmp_path / "out"))
    assert all("InMemoryTableScan" in plan for plan in plans.values()) and len(plans) == 2
    assert kept() <= before


def daily_table(spark, messages, path: str) -> None:
    decided = decide_messages(messages, SHIPPED_RULES, keep=histories.ARRIVAL)
    for day in range(4):
        upsert.merge_responses(decided.where(F.dayofyear("timestamp") % 4 == day), path)


def test_compaction_keeps_every_response(spark, sf_small, scratch):
    path, messages = f"{scratch}/responses", tables.messages(spark, sf_small)
    daily_table(spark, messages, path)
    before, files = sorted(map(tuple, upsert.read_responses(spark, path).collect())), upsert.stored_files(spark, path).select("file").distinct().count()
    # A batch written twice leaves equal rows.
    upsert._stored(spark, path).limit(50).write.partitionBy("bucket").mode("append").parquet(path)
    for _ in range(2):
        upsert.compact_responses(spark, path)
        assert sorted(map(tuple, upsert.read_responses(spark, path).collect())) == before
    held = upsert.stored_files(spark, path).select("bucket", "file").distinct().collect()
    assert len(held) == len({r.file for r in held}) < files
    daily_table(spark, messages, path)
    assert sorted(map(tuple, upsert.read_responses(spark, path).collect())) == before


def test_a_failed_compaction_loses_nothing(spark, sf_small, scratch, monkeypatch):
    path = f"{scratch}/responses"
    daily_table(spark, tables.messages(spark, sf_small).limit(200), path)
    before = sorted(map(tuple, upsert.read_responses(spark, path).collect()))
    stored = upsert._stored
    last = before[-1][0]
    broken = F.udf(lambda i: 1 / 0 if i == last else i, "string")
    monkeypatch.setattr(upsert, "_stored", lambda *a: stored(*a).withColumn("value", broken("eventId")))
    with pytest.raises(Exception, match="ZeroDivisionError"):
        upsert.compact_responses(spark, path)
    monkeypatch.undo()
    assert sorted(map(tuple, upsert.read_responses(spark, path).collect())) == before
    upsert.compact_responses(spark, path)
    assert sorted(map(tuple, upsert.read_responses(spark, path).collect())) == before


def test_tokens_replace_account_numbers(spark, tmp_path):
    # Account numbers and notes made up for the test.
    numbers = ["4000000000123", "4000000000124", None, "short"]
    notes = ["1234567890123", "a4000000000123b", "123456789012", "x 12345678901234567890 y 1234"]
    rows = [message(n, n, eventId=f"e{n}", customerAccountNumber=a, eventSource=s) for n, (a, s) in enumerate(zip(numbers, notes))] * 2
    folder = str(tmp_path / "in")
    spark.createDataFrame(rows, MESSAGE_SCHEMA).write.parquet(f"{folder}/event_messages.parquet")
    landed = [(*{**dict.fromkeys(EVENT_FIELDS), "customerAccountNumber": a}.values(), "f", START) for a in numbers]
    spark.createDataFrame(landed, CARD_EVENT_SCHEMA).write.parquet(f"{folder}/card_events.parquet")
    got = accounts.pseudonymized_events(spark, folder, "secret", str(tmp_path / "a")).orderBy("offset").collect()
    tokens = [r.account_token for r in got[::2]]
    want = [a and hmac.new(b"secret", a.encode(), "sha256").hexdigest().translate(str.maketrans("0123456789", "ghijklmnop")) for a in numbers]
    assert tokens == [r.account_token for r in got[1::2]] == want
    assert [r.eventSource for r in got[::2]] == ["*" * 13, "a" + "*" * 13 + "b", "123456789012", "x " + "*" * 20 + " y 1234"]
    files = spark.read.parquet(str(tmp_path / "a" / "card_events.parquet"))
    assert sorted(map(str, (r.account_token for r in files.collect()))) == sorted(map(str, want))
    other = accounts.pseudonymized_events(spark, folder, "other", str(tmp_path / "b")).collect()
    assert not {r.account_token for r in other} & set(want) - {None}


def test_archived_copies_add_nothing(spark, sf_small, scratch):
    inbox, archive = f"{scratch}/inbox", f"{scratch}/archive"
    records = tables.messages(spark, sf_small)
    for run in range(2):
        records.where(F.col("offset") % 2 == run).union(records.limit(100)).repartition(2).write.mode("append").parquet(inbox)
        run_to_end(start_archive(spark, inbox, archive, f"{scratch}/checkpoint", {"maxFilesPerTrigger": "1"}, "available_now"))
    rows = read_archive(spark, archive)
    assert rows.count() == rows.select("topic", "partition", "offset").distinct().count() == records.select("topic", "partition", "offset").distinct().count()
    assert rows.where(F.to_date("timestamp") != F.col("day")).count() == 0
