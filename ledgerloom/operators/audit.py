"""Role rules of the service, applied to the request log as an audit."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.jsonvalues import field, parse

# Routes that need a manager; every '/api/reports/' route does too.
MANAGER_ROUTES = ("POST /api/refund", "GET /api/transactions")
# Routes that need any known user.
USER_ROUTES = ("POST /api/checkout", "POST /api/hold", "GET /api/holds", "DELETE /api/hold")
# Routes open to anyone.
OPEN_ROUTES = ("GET /api/products",)


def authorize_requests(requests: DataFrame, users: DataFrame) -> DataFrame:
    """Per request: allowed, the reason (ok, no_user, unknown_user, not_manager) and a discount flag.

    flagged marks allowed checkouts with discount_amount > 0 from a
    non-manager: the till limits discounts to managers only on screen.
    """
    u = users.select(F.col("id").alias("uid"), F.col("role").alias("_role"))
    j = requests.join(u, F.col("user_id") == F.col("uid"), "left")
    route = F.col("route")
    needs_manager = route.isin(*MANAGER_ROUTES) | route.startswith("GET /api/reports/") | route.contains("/api/reports/")
    is_open = route.isin(*OPEN_ROUTES)
    is_manager = F.coalesce(F.col("_role") == F.lit("manager"), F.lit(False))
    reason = (
        F.when(is_open, F.lit("ok"))
        .when(F.col("user_id").isNull(), F.lit("no_user"))
        .when(F.col("uid").isNull(), F.lit("unknown_user"))
        .when(needs_manager & ~is_manager, F.lit("not_manager"))
        .otherwise(F.lit("ok"))
    )
    discount = F.try_variant_get(field(parse(F.col("body")), "discount_amount"), "$", "decimal(38,9)")
    flagged = (
        (reason == F.lit("ok"))
        & (route == F.lit("POST /api/checkout"))
        & F.coalesce(discount > 0, F.lit(False))
        & ~is_manager
    )
    return j.select(
        "request_id",
        "route",
        (reason == F.lit("ok")).alias("allowed"),
        reason.alias("reason"),
        F.coalesce(flagged, F.lit(False)).alias("flagged"),
    )
