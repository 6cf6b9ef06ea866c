"""The hand-worked SLA week: three open mails and one mail actioned twice.

Mailboxes, owners and mails here are made up for the test.
"""
import datetime as dt
from decimal import Decimal

from apledger.operators import sla

T = dt.datetime


def _tables(spark):
    email = spark.createDataFrame([
        ("m", "e1", T(2026, 8, 3), "A"), ("m", "e2", T(2026, 8, 11), "A"), ("m", "e3", T(2026, 8, 12), "")],
        "mailbox string, email_key string, received_at timestamp, owner string")
    for c in ("folder_path", "sender_email", "subject", "sla_status", "supplier_key"):
        email = email.withColumn(c, email.owner.substr(0, 0))
    actions = spark.createDataFrame([
        ("m", "a1", "e4", T(2026, 8, 10), T(2026, 8, 11), "A"),
        ("m", "a2", "e4", T(2026, 8, 10), T(2026, 8, 12, 12), "B")],
        "mailbox string, action_key string, email_key string, received_at timestamp, actioned_at timestamp, owner string")
    for c in ("action", "supplier_key"):
        actions = actions.withColumn(c, actions.owner.substr(0, 0))
    weekly = spark.createDataFrame([], "mailbox string, week_start date, owner string, week_end date, net_change bigint")
    return {"sla_email_table": email, "sla_action_table": actions, "sla_weekly_owner_table": weekly}


def test_team_and_owner_figures(spark):
    report = sla.SlaReport(_tables(spark), T(2026, 8, 14))
    assert (report.start, report.end) == (dt.date(2026, 8, 10), dt.date(2026, 8, 14))
    k = report.kpis().first()
    assert (k.open_emails, k.aged_open_emails, k.weekly_received, k.weekly_actioned, k.weekly_gap,
            k.weekly_net_change, k.people_needed) == (3, 1, 3, 1, 2, 2, 6)
    assert k.avg_weekly_actioned_per_owner == Decimal("0.33") and k.avg_resolution_days == Decimal("2.50")
    owners = {r.owner: r for r in report.owner_summary().collect()}
    got = {o: (r.open, r.received, r.actioned, r.gap, r.throughput, r.avg_resolution_days, r.people_needed)
           for o, r in owners.items()}
    assert got == {
        "A": (2, 2, 1, 1, Decimal("1.00"), Decimal("0.00"), 1),
        "Unassigned": (1, 1, 0, 1, Decimal("0.33"), Decimal("0.00"), 3),
        "B": (0, 1, 1, 0, Decimal("1.00"), Decimal("2.50"), 0),
    }
    res = report.resolution().first()
    assert (res.email_key, res.owner, res.duration_days) == ("e4", "B", Decimal("2.50"))
