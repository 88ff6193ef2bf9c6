"""Business rules expressed as column expressions.

These are the scoring, banding and labelling rules of the retail domain;
keeping them in one place means every job applies the same thresholds.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderlens.functions.columns import clamp

# Risk bands on churn probability: High at 0.70 and above, the middle band at 0.40.
HIGH_RISK = 0.70
MEDIUM_RISK = 0.40

# Spend line that separates VIP segments from the rest (pounds of monetary value).
VIP_SPEND = 2000.0

SEGMENT_NAMES = ["Top VIP Customers", "At-Risk VIP Customers",
                 "Active Customers", "Inactive / Dormant Customers"]


def fallback_churn_probability(recency: Column, frequency: Column) -> Column:
    """Model-free churn score: logistic in recency and order count, kept in [0.05, 0.95]."""
    raw = F.lit(1.0) / (F.lit(1.0) + F.exp(F.lit(-0.03) * (recency - F.lit(60))
                                           + F.lit(0.1) * frequency))
    return clamp(raw, 0.05, 0.95)


def fallback_future_value(monetary: Column) -> Column:
    """Model-free 90-day value: a quarter of historical spend."""
    return F.lit(0.25) * monetary


def risk_level(prob: Column, middle_label: str = "Medium Risk") -> Column:
    """Band a churn probability. Uploads call the middle band 'Needs Attention'."""
    return (F.when(prob >= HIGH_RISK, F.lit("High Risk"))
            .when(prob >= MEDIUM_RISK, F.lit(middle_label))
            .otherwise(F.lit("Low Risk")))


def rule_segment(monetary: Column, recency: Column, prob: Column) -> Column:
    """Rule-based segment from spend, recency and churn probability."""
    return (F.when((monetary >= VIP_SPEND) & (recency <= 60), F.lit(SEGMENT_NAMES[0]))
            .when((monetary >= VIP_SPEND) & ((recency > 60) | (prob >= MEDIUM_RISK)),
                  F.lit(SEGMENT_NAMES[1]))
            .when((monetary < VIP_SPEND) & (recency <= 90), F.lit(SEGMENT_NAMES[2]))
            .otherwise(F.lit(SEGMENT_NAMES[3])))


def thirty_day_measures(value: Column, risk: Column) -> dict[str, Column]:
    """90-day value and risk spread evenly over three months."""
    expected = value / F.lit(3.0)
    lose = risk / F.lit(3.0)
    return {
        "expected_30d_revenue": expected,
        "may_lose_30d": lose,
        "loss_pct_30d": F.when(expected != 0, lose / expected * F.lit(100.0)).otherwise(F.lit(0.0)),
    }


def expiry_status(days: Column) -> Column:
    return (F.when(days < 0, F.lit("Expired"))
            .when(days <= 30, F.lit("Expiring Soon"))
            .otherwise(F.lit("Healthy")))


def catalogue_discount(days: Column) -> Column:
    """Recommended clearance discount (percent) by days to expiry."""
    return (F.when(days >= 31, F.lit(0.0)).when(days >= 15, F.lit(10.0))
            .when(days >= 8, F.lit(20.0)).when(days >= 3, F.lit(30.0))
            .when(days >= 1, F.lit(40.0)).otherwise(F.lit(50.0)))


def upload_discount(days: Column) -> Column:
    """Clearance discount used for uploaded files: 30 % within a week, 20 % within a month."""
    return (F.when(days <= 7, F.lit(30.0)).when(days <= 30, F.lit(20.0))
            .otherwise(F.lit(0.0)))


def days_label(days: Column) -> Column:
    return (F.when(days < -1, F.format_string("Expired %d days ago", -days))
            .when(days == -1, F.lit("Expired yesterday"))
            .when(days == 0, F.lit("Expires today"))
            .when(days == 1, F.lit("Expires tomorrow"))
            .otherwise(F.format_string("Expires in %d days", days)))


def service_z(level: Column) -> Column:
    """Normal quantile for the supported service levels; 1.645 otherwise."""
    return (F.when(level == 0.90, F.lit(1.282)).when(level == 0.95, F.lit(1.645))
            .when(level == 0.98, F.lit(2.054)).when(level == 0.99, F.lit(2.326))
            .otherwise(F.lit(1.645)))
