"""Scopes, visibility and the dashboard on the hand-written ledger."""

from __future__ import annotations

import datetime as dt

import pytest

from feeledger.operators import access, balances, dashboard
from tests.conftest import money


@pytest.fixture(scope="module")
def ledger(edge):
    return balances.build_ledger(edge.sales, edge.payments).cache()


def listing_ids(edge, ledger, user_id, **kw):
    scope = access.scope_of(edge.users, user_id)
    return sorted(r.sale_id for r in dashboard.dashboard_listing(ledger, edge.branches, scope, **kw).collect())


def test_visible_sales_per_user(edge):
    pairs = access.visible_sales(edge.users, edge.sales).collect()
    seen = {}
    for p in pairs:
        seen.setdefault(p.user_id, set()).add(p.sale_id)
    assert seen[1] == set(range(1, 9))
    assert seen[5] == set(range(1, 9))
    assert seen[2] == {1, 2}
    assert 3 not in seen and 4 not in seen


def test_user_scopes_label(edge):
    rows = {r.user_id: r.branch_name for r in access.user_scopes(edge.users, edge.branches).collect()}
    assert rows[1] == "All Branches" and rows[2] == "North" and rows[4] == "South"


def test_default_dashboard_head_office(edge, ledger):
    assert listing_ids(edge, ledger, 1) == [1, 2, 4, 7]
    scope = access.scope_of(edge.users, 1)
    s = dashboard.financial_summary(dashboard.dashboard_listing(ledger, edge.branches, scope)).first()
    assert (s.gross_total, s.received_total, s.pending_total) == (money(38000), money(14100), money(24000))
    text = dashboard.summary_text(dashboard.financial_summary(dashboard.dashboard_listing(ledger, edge.branches, scope)))
    assert text.first().pct_text == "63.2%"
    assert text.first().gross_text == "₹38,000.00"


def test_default_dashboard_admin(edge, ledger):
    assert listing_ids(edge, ledger, 2) == [1, 2]
    # An Admin's branch choice is ignored.
    assert listing_ids(edge, ledger, 2, branch="South") == [1, 2]


def test_users_without_scope_see_nothing(edge, ledger):
    assert listing_ids(edge, ledger, 3) == []
    assert listing_ids(edge, ledger, 4) == []
    assert listing_ids(edge, ledger, 99) == []


def test_empty_selection_gives_zeros(edge, ledger):
    scope = access.scope_of(edge.users, 1)
    empty = dashboard.dashboard_listing(ledger, edge.branches, scope, branch="East")
    s = dashboard.financial_summary(empty).first()
    assert (s.gross_total, s.received_total, s.pending_total, s.pending_pct) == (money(0), money(0), money(0), 0.0)


def test_branch_name_ignores_case_and_merges_namesakes(edge, ledger):
    assert listing_ids(edge, ledger, 1, branch="north", start=dt.date(2020, 1, 1), end=dt.date(2030, 1, 1)) == [
        1,
        2,
        6,
    ]


def test_reversed_period_matches_nothing(edge, ledger):
    assert listing_ids(edge, ledger, 1, start=dt.date(2027, 1, 1), end=dt.date(2024, 1, 1)) == []


def test_product_filter_ignores_case(edge, ledger):
    assert listing_ids(edge, ledger, 1, product="sql") == [4]


def test_by_user_equals_each_summary(edge, ledger):
    by_user = {r.user_id: r for r in dashboard.dashboard_by_user(ledger, edge.branches, edge.users).collect()}
    for user_id in range(1, 6):
        scope = access.scope_of(edge.users, user_id)
        one = dashboard.financial_summary(dashboard.dashboard_listing(ledger, edge.branches, scope)).first()
        assert by_user[user_id].asDict() == {"user_id": user_id, **one.asDict()}


def test_filter_grid_equals_each_summary(edge, ledger):
    grid = dashboard.dashboard_filter_grid(ledger, edge.branches).collect()
    assert len(grid) == 4 * 8
    head = access.scope_of(edge.users, 1)
    for r in grid:
        listing = dashboard.dashboard_listing(ledger, edge.branches, head, branch=r.branch_choice, product=r.product_choice)
        one = dashboard.financial_summary(listing).first()
        assert (r.gross_total, r.received_total, r.pending_total, r.pending_pct) == tuple(one)
