"""Query plans: reports, audits, activity analytics and catalogue checks."""
