"""Queries over the bank's tables: customer base, scoring, labelling, reports and audits."""
