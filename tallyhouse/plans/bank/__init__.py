"""Banking jobs: transfers, payroll, loads, audit, reports and fraud screening."""
