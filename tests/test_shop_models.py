"""Account, catalogue and client jobs against plain-Python models over made-up histories."""

from __future__ import annotations

import random
import time
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from eventscope.operators.components import connected
from eventscope.plans import accounts, catalog, clients, items, orders
from eventscope.sources import tables

DAY = 86_400


@pytest.mark.parametrize("bucket", [3, 50, DAY])
def test_takeovers_across_bucket_edges(spark, bucket):
    rnd = random.Random(bucket)
    rows = [(rnd.choice([1, 1, 1, 2, 3]), rnd.choice(["a", "b", "c", None]), rnd.choice(["fail"] * 5 + ["success", "success", None, "FAIL"]),
             rnd.randint(-20, 80), seq) for seq in range(400)]
    expected = set()
    for user in {r[0] for r in rows}:
        run, known = [], set()
        for _, ip, kind, at, seq in sorted((r for r in rows if r[0] == user), key=lambda r: r[3:]):
            if kind == "success" and len(run) >= 2:
                expected.add((user, ip, at, seq, len(run), len({x for x, _ in run if x}), run[0][1], run[-1][1], ip and ip in known))
            known |= {ip} if kind == "success" else set()
            run = [*run, (ip, at)] if kind == "fail" else []
    events = spark.createDataFrame(rows + rows[::7], tables.LOGIN_EVENTS)
    got = accounts.account_takeovers(events, bucket_seconds=bucket).collect()
    assert len(got) == len(expected) > 5
    assert {tuple(r) for r in got} == expected


def test_purchases_after_suspicious_logins_equal_a_nested_loop(spark):
    rnd = random.Random(1)
    logins, seq = [], 0
    for _ in range(120):
        user, at = rnd.choice([1, 1, 1, 2]), rnd.randrange(5000)
        logins += [(user, "a", kind, at, seq + k) for k, kind in enumerate(["fail", "fail", "success"])]
        seq += 3
    events = spark.createDataFrame(logins, tables.LOGIN_EVENTS)
    paid = {k: rnd.randrange(6000) for k in range(200)}
    payments = spark.createDataFrame([(k, "pay", at + again, 2 * k + again) for k, at in paid.items() for again in (0, 1)],
                                     tables.ORDER_EVENTS)
    buyers = {k: rnd.choice([1, 1, 2, None]) for k in range(190)}
    shop = spark.createDataFrame([(k, user, None, None, 0) for k, user in buyers.items()], tables.SHOP_ORDERS)
    expected = sorted((r.seq, k) for r in accounts.account_takeovers(events).collect() for k, user in buyers.items()
                      if user == r.user_id and 0 <= paid[k] - r.epoch_seconds < 100)
    got = accounts.login_to_purchase(events, payments, shop, within=100)
    assert sorted((r.login_seq, r.order_id) for r in got.collect()) == expected != []


def union_find(links):
    root = {}

    def find(x):
        while root.setdefault(x, x) != x:
            x = root[x]
        return x
    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {x: find(x) for x in root}


def test_linked_accounts_equal_union_find_and_ignore_common_addresses(spark):
    rnd = random.Random(4)
    logins = [(rnd.randrange(150), f"ip{rnd.randrange(120)}", rnd.choice(["success", "success", "fail"]), 0, k) for k in range(230)]
    logins += [(user, "proxy", "success", 0, 1000 + user) for user in range(150)] + [(500, None, "success", 0, 1), (501, None, "success", 0, 2)]
    sessions = [(k, rnd.randrange(90), rnd.choice([None, rnd.randrange(150)]), None, None, None, None, 0, k) for k in range(60)]
    uses = defaultdict(set)
    for user, ip, kind, *_ in logins:
        if kind == "success" and ip:
            uses[ip].add(user)
    for _, device, user, *_ in sessions:
        if user is not None:
            uses[device].add(user)
    group = union_find(p for users in uses.values() if len(users) <= 10 for p in combinations(sorted(users), 2))
    size = Counter(group.values())
    got = accounts.linked_accounts(spark.createDataFrame(logins, tables.LOGIN_EVENTS), spark.createDataFrame(sessions, tables.SESSION_EVENTS))
    assert {tuple(r) for r in got.collect()} == {(user, g, size[g]) for user, g in group.items()}


def test_groups_of_a_long_chain_and_no_links(spark):
    chain = [(k, k + 1) for k in range(60)] + [(100, 101), (7, 7), (None, 3)]
    links = spark.createDataFrame(chain, "a bigint, b bigint")
    assert {tuple(r) for r in connected(links).collect()} == {*((k, 0) for k in range(61)), (100, 100), (101, 100)}
    assert connected(links.where("false")).count() == 0


@pytest.mark.parametrize("block", [1, 3, 256])
def test_baskets_in_blocks_give_every_pair_once(spark, block):
    rnd = random.Random(2)
    rows = [(1, item, 0, "buy", 5) for item in range(40)] + [(rnd.randrange(2, 6), rnd.randrange(40), 0, rnd.choice(["buy", "pv", "buy "]), rnd.randrange(3 * DAY))
                                                           for _ in range(200)]
    baskets = defaultdict(set)
    for user, item, _, kind, at in rows:
        if kind == "buy":
            baskets[user, at // DAY].add(item)
    pairs = Counter(p for items in baskets.values() for p in combinations(sorted(items), 2))
    alone = Counter(item for items in baskets.values() for item in items)
    expected = {(a, b, n, alone[a], alone[b], n * len(baskets) / (alone[a] * alone[b])) for (a, b), n in pairs.items()}
    got = catalog.bought_together(spark.createDataFrame(rows, tables.BEHAVIOR_EVENTS), block).collect()
    assert len(got) == len(expected)
    assert {tuple(r) for r in got} == expected


@pytest.mark.parametrize("recent,usual", [(21_600, 259_200), (600, 7200)])
def test_trends_equal_a_sequential_model(spark, recent, usual):
    rnd = random.Random(recent)
    rows = [(1, rnd.randrange(3), 0, "pv", rnd.choice([0, 0, 130, 400]) * DAY + rnd.randrange(-2 * DAY, 3 * DAY)) for _ in range(300)]
    got = catalog.trending_items(spark.createDataFrame(rows, tables.BEHAVIOR_EVENTS).repartition(5), recent, usual).collect()
    assert len(got) == len({(r[1], r[4] // DAY) for r in rows})
    for r in got:
        end = (r.day.toordinal() - 719_163 + 1) * DAY
        ages = [end - at for _, item, _, _, at in rows if item == r.item_id and at < end]
        sums = [sum(2.0 ** (-age / half_life) for age in ages) for half_life in (recent, usual)]
        assert (r.recent, r.usual, r.trend) == pytest.approx((*sums, usual / recent * sums[0] / sums[1]))
        assert r.views == sum(age <= DAY for age in ages)


def test_each_event_finds_the_category_valid_at_its_time(spark):
    def event(day, category, seq):
        return (1, 1, None, "ads", "view", 9, category, day * DAY + 5, seq)
    days = [(0, None), (3, 7), (3, 7), (3, 8), (4, None), (9, None), (12, 8), (12, 7), (12, 8), (20, 7)]
    rows = [event(day, category, k) for k, (day, category) in enumerate(days)]
    events = spark.createDataFrame(rows + rows[:3], tables.SESSION_EVENTS)
    found = catalog.with_valid_category(events)
    assert [r.valid_category for r in found.orderBy("seq").collect()] == [None, 7, 7, 7, 7, 7, 8, 8, 8, 7]
    periods = catalog.item_category_history(found).orderBy("valid_from").collect()
    assert [(str(r.valid_from), str(r.valid_to), r.category_id, r.events, r.corrected) for r in periods] == [
        ("1970-01-04", "1970-01-12", 7, 5, 3), ("1970-01-13", "1970-01-20", 8, 3, 1), ("1970-01-21", "None", 7, 1, 0)]


def test_planted_beats_are_found_among_random_clients(spark):
    rnd = random.Random(3)
    times = {f"poll{k}": [k + n * 60 for n in range(300) if rnd.random() < 0.9] + [rnd.randrange(18_000) for _ in range(20)] for k in range(5)}
    times |= {f"person{k}": [rnd.randrange(18_000) for _ in range(200)] for k in range(20)} | {"rare": [0, 60, 120]}
    rows = [(ip, "/x", at, 1000 * n + k) for n, (ip, own) in enumerate(times.items()) for k, at in enumerate(own)]
    got = clients.periodic_clients(spark.createDataFrame(rows, tables.API_REQUESTS), bucket_seconds=700).collect()
    assert {r.ip for r in got if r.periodic} == {f"poll{k}" for k in range(5)}
    assert {r.interval_seconds for r in got if r.periodic} == {60}
    assert len(got) == 25


def template_model(urls, share, least):
    def head(piece):
        return "*" + piece.lstrip("0123456789") if piece[:1] in set("0123456789") else piece
    pieces = [[head(p) for p in u.split("?")[0].split("/")] for u in urls]
    final = [[] for _ in urls]
    for level in range(max(map(len, pieces))):
        live = [k for k, p in enumerate(pieces) if len(p) > level]
        seen = defaultdict(Counter)
        for k in live:
            seen[tuple(final[k])][pieces[k][level]] += 1
        for k, here in [(k, seen[tuple(final[k])]) for k in live]:
            n = here[pieces[k][level]]
            final[k].append(pieces[k][level] if n >= least and n >= share * here.total() else "*")
    requests, paths = Counter(), defaultdict(set)
    for url, own in zip(urls, final, strict=True):
        requests["/".join(own)] += 1
        paths["/".join(own)].add(url.split("?")[0])
    return {(t, n, len(paths[t])) for t, n in requests.items()}


def test_url_templates_equal_a_model(spark):
    rnd = random.Random(6)
    urls = [f"/{rnd.choice(['item', 'user', '9x', ''])}/{rnd.randrange(50)}{rnd.choice(['', '.css', '/a/b', '/a', '//', f'/n{rnd.random()}/c'])}?q={k}"
            for k in range(900)] + ["/deep" + "/x" * 500] * 40 + ["", "?", "/item/1", "/item/2"]
    for share, least in ((0.01, 10), (0.3, 2)):
        got = clients.url_templates(spark.createDataFrame([(u,) for u in urls], "url string"), share, least)
        assert {tuple(r) for r in got.collect()} == template_model(urls, share, least)
    assert clients.url_templates(spark.createDataFrame([], "url string")).count() == 0


def test_survival_equals_a_hand_worked_curve(spark):
    # made-up orders: waits 2 (paid), 2 (cancelled), 4 (paid), 4 (paid), 9 (open until the last event at 10)
    rows = [(1, "create", 0, 1), (1, "pay", 2, 2), (2, "create", 1, 3), (2, "cancel", 3, 4), (2, "pay", 4, 5), (3, "create", 0, 6),
            (3, "modify", 1, 7), (3, "pay", 4, 8), (4, "create", 6, 9), (4, "create", 7, 10), (4, "pay", 10, 11), (5, "create", 1, 12),
            (6, "pay", 3, 13), (7, "PAY", 3, 14)]
    for bucket in (1, 3, 3600):
        got = orders.payment_survival(spark.createDataFrame(rows + rows[:4], tables.ORDER_EVENTS), bucket).orderBy("after_seconds")
        assert [tuple(r) for r in got.collect()] == [(2, 5, 1, 0.8), (4, 3, 2, pytest.approx(0.8 / 3))]


@pytest.mark.parametrize("within", [50, DAY, 3 * DAY])
def test_carts_find_the_next_purchase_across_buckets(spark, within):
    rnd = random.Random(within)
    rows = [(rnd.choice([1, 1, 2]), 5, 0, rnd.choice(["cart", "cart", "cart", "buy"]), rnd.randrange(-DAY, 9 * DAY)) for _ in range(90)]
    rows += rows[:9]
    lost = [(u, at // DAY) for u, _, _, kind, at in rows if kind == "cart" and not any(
        v == u and k == "buy" and 0 <= b - at < within for v, _, _, k, b in rows)]
    carts = Counter(at // DAY for *_, kind, at in rows if kind == "cart")
    got = items.cart_abandonment(spark.createDataFrame(rows, tables.BEHAVIOR_EVENTS), within).collect()
    assert {(r.day.toordinal() - 719_163, r.carts, r.abandoned, r.abandoning_users) for r in got} == {
        (day, n, sum(d == day for _, d in lost), len({u for u, d in lost if d == day})) for day, n in carts.items()}


def test_a_million_events_of_one_user_and_item_end_soon(spark):
    events = spark.range(1_000_000).selectExpr("1L user_id", "2L item_id", "0 category_id",
                                               "if(id % 7 = 0, 'buy', 'cart') behavior", "id % 400000 epoch_seconds")
    begun = time.monotonic()
    assert sum(r.carts for r in items.cart_abandonment(events).collect()) == 857_142
    assert time.monotonic() - begun < 60


def test_order_job_without_orders(spark, tmp_path):
    spark.createDataFrame([], tables.ORDER_EVENTS).write.parquet(f"{tmp_path}/order_events.parquet")
    assert orders.order_timeout_job_query(spark, str(tmp_path)).collect() == []
