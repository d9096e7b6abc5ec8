"""Accounts at risk: guessed passwords, what is bought after them, and accounts run by one person.

``account_takeovers`` finds successful logins that end a run of failures,
``login_to_purchase`` the orders paid soon after such a login, and
``linked_accounts`` groups accounts that share client addresses or devices.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventscope.operators.components import connected
from eventscope.operators.keyed import floor_div, with_prior
from eventscope.operators.quality import distinct_rows
from eventscope.plans.logins import is_failure, is_success
from eventscope.plans.orders import PAY
from eventscope.sources.sinks import save_table
from eventscope.sources.tables import login_events, order_events, session_events, shop_orders

MIN_FAILURES = 2
PURCHASE_WITHIN_SECONDS = 3600
#: An address or device with more accounts is shared by strangers and links nobody.
MAX_SHARING_ACCOUNTS = 10


def account_takeovers(events: DataFrame, min_failures: int = MIN_FAILURES, bucket_seconds: int = 86400) -> DataFrame:
    """Successful logins directly after ``min_failures`` or more failures of the same user.

    A run of failures and the event that ends it share one number: how many events
    other than failures the user had before.  That number is a running sum over time
    buckets, so a user under steady attack is spread over tasks, and one aggregate
    per run then combines before the shuffle, wherever bucket edges cut it.
    ``known_ip`` tells whether the user had logged in from the address before.
    """
    events = distinct_rows(events)
    numbered = with_prior(events, "user_id", ["epoch_seconds", "seq"], floor_div(F.col("epoch_seconds"), bucket_seconds),
                          F.when(is_failure(), 0).otherwise(1), how="sum", out="_run")
    failed = is_failure()
    runs = numbered.groupBy("user_id", "_run").agg(
        F.max(F.when(is_success(), F.struct("ip", "epoch_seconds", "seq"))).alias("_end"),
        F.count_if(failed).alias("fail_count"),
        F.count_distinct(F.when(failed, F.col("ip"))).alias("fail_ips"),
        F.min(F.when(failed, F.col("epoch_seconds"))).alias("first_fail_seconds"),
        F.max(F.when(failed, F.col("epoch_seconds"))).alias("last_fail_seconds"))
    taken = runs.where(F.col("_end").isNotNull() & (F.col("fail_count") >= min_failures)).select(
        "user_id", "_end.*", "fail_count", "fail_ips", "first_fail_seconds", "last_fail_seconds")
    seen = (events.where(is_success() & F.col("ip").isNotNull()).groupBy("user_id", "ip")
            .agg(F.min(F.struct("epoch_seconds", "seq")).alias("_seen")))
    return taken.join(seen, ["user_id", "ip"], "left").select(
        "user_id", "ip", "epoch_seconds", "seq", "fail_count", "fail_ips", "first_fail_seconds", "last_fail_seconds",
        (F.col("_seen") < F.struct("epoch_seconds", "seq")).alias("known_ip"))


def login_to_purchase(logins: DataFrame, payments: DataFrame, orders: DataFrame,
                      within: int = PURCHASE_WITHIN_SECONDS) -> DataFrame:
    """Each suspicious login with each order of the same user paid less than ``within`` seconds later.

    Logins and payments meet in time buckets as wide as the bound, each login in its own
    bucket and the next one, so a user with very many of both is split by time.
    """
    suspicious = account_takeovers(logins).select(
        F.col("seq").alias("login_seq"), "user_id", "ip", "known_ip", F.col("epoch_seconds").alias("login_seconds"))
    bucket = floor_div(F.col("login_seconds"), within)
    suspicious = suspicious.withColumn("_bucket", F.explode(F.array(bucket, bucket + 1)))
    paid = (payments.where(F.col("event_type") == PAY).groupBy("order_id").agg(F.min("epoch_seconds").alias("pay_seconds"))
            .join(orders.where(F.col("user_id").isNotNull()).select("order_id", "user_id", "amount_cents"), "order_id")
            .withColumn("_bucket", floor_div(F.col("pay_seconds"), within)))
    after = F.col("pay_seconds") - F.col("login_seconds")
    return suspicious.join(paid, ["user_id", "_bucket"]).where((after >= 0) & (after < within)).select(
        "login_seq", "user_id", "ip", "known_ip", "login_seconds", "order_id", "pay_seconds", "amount_cents")


def _shared(uses: DataFrame, max_accounts: int) -> DataFrame:
    """Links (a, b) between the accounts of each ``thing`` that 2 to ``max_accounts`` of them use."""
    uses = uses.where(F.col("thing").isNotNull() & F.col("user_id").isNotNull()).distinct()
    first = (uses.groupBy("thing").agg(F.count("*").alias("accounts"), F.min("user_id").alias("a"))
             .where(F.col("accounts").between(2, max_accounts)))
    return uses.join(first, "thing").where("a <> user_id").select("a", F.col("user_id").alias("b"))


def linked_accounts(logins: DataFrame, sessions: DataFrame, max_accounts: int = MAX_SHARING_ACCOUNTS) -> DataFrame:
    """Groups of accounts joined by successful logins from one address or by one device.

    Links carry over any number of steps.  Addresses and devices with more than
    ``max_accounts`` accounts link nobody; they are counted, but their accounts are
    never gathered.  Accounts without a link have no row.
    """
    links = (_shared(logins.where(is_success()).select(F.col("ip").alias("thing"), "user_id"), max_accounts)
             .union(_shared(sessions.select(F.col("device_id").alias("thing"), "user_id"), max_accounts)))
    groups = connected(links)
    sizes = groups.groupBy("group").agg(F.count("*").alias("accounts"))
    return groups.join(sizes, "group").select(F.col("node").alias("user_id"), F.col("group").alias("group_id"), "accounts")


def account_takeovers_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Takeovers in the login table."""
    return account_takeovers(login_events(spark, base_dir))


def login_to_purchase_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Purchases after suspicious logins, written as an alert table."""
    return save_table(spark, login_to_purchase(login_events(spark, base_dir), order_events(spark, base_dir),
                                               shop_orders(spark, base_dir)), "login_to_purchase")


def linked_accounts_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Linked accounts of the login and session tables."""
    return linked_accounts(login_events(spark, base_dir), session_events(spark, base_dir))


_TAKEOVERS = """
    e AS (SELECT DISTINCT user_id, ip, event_type, epoch_seconds, seq,
                 coalesce(event_type = 'fail', false) AS failed FROM login_events),
    r AS (SELECT *, coalesce(sum(CASE WHEN failed THEN 0 ELSE 1 END) OVER (
              PARTITION BY user_id ORDER BY epoch_seconds, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS run
          FROM e),
    f AS (SELECT user_id, run, count(*) AS fail_count, count(DISTINCT ip) AS fail_ips,
                 min(epoch_seconds) AS first_fail_seconds, max(epoch_seconds) AS last_fail_seconds
          FROM r WHERE failed GROUP BY ALL HAVING count(*) >= 2),
    takeovers AS (
        SELECT s.user_id, s.ip, s.epoch_seconds, s.seq, fail_count, fail_ips, first_fail_seconds, last_fail_seconds,
               CASE WHEN s.ip IS NOT NULL THEN EXISTS (
                   SELECT 1 FROM e p WHERE p.user_id = s.user_id AND p.ip = s.ip AND p.event_type = 'success'
                   AND (p.epoch_seconds, p.seq) < (s.epoch_seconds, s.seq)) END AS known_ip
        FROM r s JOIN f USING (user_id, run) WHERE s.event_type = 'success')
"""

ACCOUNT_TAKEOVERS_SQL = f"WITH {_TAKEOVERS} SELECT * FROM takeovers"

LOGIN_TO_PURCHASE_SQL = f"""
WITH {_TAKEOVERS},
    paid AS (SELECT order_id, min(epoch_seconds) AS pay_seconds FROM order_events WHERE event_type = 'pay' GROUP BY 1)
SELECT t.seq AS login_seq, t.user_id, t.ip, t.known_ip, t.epoch_seconds AS login_seconds, order_id, pay_seconds, amount_cents
FROM takeovers t JOIN shop_orders o ON o.user_id = t.user_id JOIN paid USING (order_id)
WHERE pay_seconds >= t.epoch_seconds AND pay_seconds < t.epoch_seconds + 3600
"""
