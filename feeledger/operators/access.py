"""Who may see what: users, their scope and row-level filtering of sales.

One rule everywhere: a user whose role is ``Super Admin`` sees every sale (with or without a
branch); an ``Admin`` with a branch sees that branch's sales; every other user (no role, or an
Admin without a branch) sees nothing.  The branch label shown at sign-in grants nothing.

A scope is a frame with one row per user: ``user_id``, ``sees_all`` and ``scope_branch_id``.
For every user at once, Admins meet their branch's sales through an equi-join on the branch
and Super Admins' pairs are exploded from their (bounded) id list on each sale row.  For one
user the scope is at most one row (``user_id`` is a key) and is applied as a filter through a
scalar subquery, with no join at all.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feeledger.schema import ADMIN, ALL_BRANCHES_LABEL, SUPER_ADMIN
# Every user's role and branch with the branch's name, or a fixed label.
USER_SCOPES_SQL = """
SELECT u.user_id, u.username, u.role, u.branch_id,
       COALESCE(b.branch_name, 'All Branches') AS branch_name
FROM users u LEFT JOIN branches b ON u.branch_id = b.branch_id
"""

# Every (user, sale) pair the user may see.
VISIBLE_SALES_SQL = """
SELECT u.user_id, s.sale_id
FROM users u JOIN customer_sales s
  ON u.role = 'Super Admin'
  OR (u.role = 'Admin' AND u.branch_id IS NOT NULL AND s.branch_id = u.branch_id)
"""


def _all_key():
    """Branch key of the all-branches scope.

    It only ever travels with ``sees_all = true``, so it cannot collide with a real branch id,
    which always travels with ``sees_all = false``.
    """
    return F.lit(0).cast("bigint")


def user_scopes(users: DataFrame, branches: DataFrame) -> DataFrame:
    """Each user's role and branch, labelled with the branch name or ``All Branches``."""
    names = branches.select("branch_id", "branch_name")
    return users.join(names, "branch_id", "left").select(
        "user_id",
        "username",
        "role",
        "branch_id",
        F.coalesce(F.col("branch_name"), F.lit(ALL_BRANCHES_LABEL)).alias("branch_name"),
    )


def scopes(users: DataFrame) -> DataFrame:
    """``user_id, sees_all, scope_branch_id`` for users who see anything at all."""
    sees_all = F.col("role") == F.lit(SUPER_ADMIN)
    branch_admin = (F.col("role") == F.lit(ADMIN)) & F.col("branch_id").isNotNull()
    return users.where(sees_all | branch_admin).select(
        "user_id",
        sees_all.alias("sees_all"),
        F.when(sees_all, _all_key()).otherwise(F.col("branch_id")).alias("scope_branch_id"),
    )


def scope_of(users: DataFrame, user_id: int) -> DataFrame:
    """The scope row of one user (no row when the user sees nothing or does not exist)."""
    return scopes(users.where(F.col("user_id") == F.lit(user_id)))


def visible_sales(users: DataFrame, sales: DataFrame) -> DataFrame:
    """One row per (user, sale) the user may see.

    Admins meet their branch's sales through an equi-join on ``branch_id``.  Super Admins see
    every sale, so their pairs are made by exploding the list of Super Admin ids, gathered by
    one scalar subquery over the users table (a fixed-size dimension), on every sale row: no
    join and no join key that every sale would share.
    """
    scope = scopes(users)
    admins = scope.where(~F.col("sees_all")).select("user_id", F.col("scope_branch_id").alias("branch_id"))
    admin_pairs = sales.select("sale_id", "branch_id").join(admins, "branch_id", "inner")
    supers = scope.where(F.col("sees_all")).agg(F.sort_array(F.collect_list("user_id")).alias("ids")).scalar()
    super_pairs = sales.select("sale_id", F.explode(supers).alias("user_id"))
    return admin_pairs.select("user_id", "sale_id").unionByName(super_pairs.select("user_id", "sale_id"))


def visible_in(scope: DataFrame) -> tuple[Column, Column]:
    """Whether a single user's ``scope`` (at most one row) sees every sale, and whether it sees
    the sale at hand, by its ``branch_id``; both false for an empty scope.

    The scope row is read as one scalar subquery, so visibility is a plain expression on the
    sales rows: no join, no shuffle, and no hot join key however many sales a Super Admin sees.
    """
    row = scope.select(F.struct("sees_all", "scope_branch_id").alias("s")).scalar()
    sees_all = F.coalesce(row.getField("sees_all"), F.lit(False))
    return sees_all, sees_all | F.coalesce(F.col("branch_id") == row.getField("scope_branch_id"), F.lit(False))


def restrict_to_scope(sales: DataFrame, scope: DataFrame, keep_flags: bool = False) -> DataFrame:
    """Rows of ``sales`` visible to a single user's ``scope``; none when it is empty.

    With ``keep_flags`` the ``sees_all`` flag of the scope is kept as a column.
    """
    sees_all, sees_row = visible_in(scope)
    visible = sales.where(sees_row)
    return visible.withColumn("sees_all", sees_all) if keep_flags else visible
