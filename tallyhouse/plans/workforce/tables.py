"""Column defaults and constraints for the workforce tables."""

EMPLOYEE_DEFAULTS = {"department": "General", "salary": 40_000, "status": "Active"}
EMPLOYEE_LENGTHS = {"first_name": 50, "last_name": 50, "department": 50, "status": 20}
# Data type of salaries in source data and reports.
SALARY_TYPE = "decimal(10,2)"
PROJECT_STATUSES = ("Active", "Completed", "On hold")

IT_DEPT_ID = 101
HR_DEPT_ID = 102
