"""DataFrame operators: audits, the current-version upsert, the customer
merge, amount repair, reports, monthly trends and feed checks."""
