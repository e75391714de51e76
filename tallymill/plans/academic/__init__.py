"""Load jobs, audits and reports for eight related tables of university records."""
