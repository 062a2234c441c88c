"""DataFrame-to-DataFrame operators: balances, access rules, reports, audits and entry checks."""
