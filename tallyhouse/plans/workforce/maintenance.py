"""Bulk updates and deletes on the workforce tables, run individually or as one maintenance job.

Raises and extensions are not idempotent, so each runs only once per business day and store.
"""

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, date_add, expr, isnull, lit, min_by, when

from tallyhouse.functions.dates import DEFAULT_AS_OF, daily_run_id
from tallyhouse.functions.money import safe_divide, scale_amount
from tallyhouse.operators import mutations
from tallyhouse.operators.cascade import Deletable, Restrict, delete_with_dependants
from tallyhouse.operators.constraints import find_duplicate_keys
from tallyhouse.operators.joins import flag_not_in, lookup_join, union_all
from tallyhouse.operators.mutations import Mutation
from tallyhouse.plans.workforce.tables import EMPLOYEE_DEFAULTS, SALARY_TYPE
from tallyhouse.scratch import materialize, workspace
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.sources.writes import Append, Declare, Replace, Write

PROJECT_RETENTION_CUTOFF = date(2023, 1, 1)
VETERAN_HIRE_CUTOFF = date(2020, 1, 1)
EXTENSION_DAYS = 30


def raise_and_promote(
    spark: SparkSession,
    source: str,
    store: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Promote Sales staff with a 15% raise, raise IT salaries by 5,000, and return the changes."""
    warehouse = Warehouse(spark, source, store)
    run_id = daily_run_id("raise_and_promote", as_of)
    if not warehouse.finished(run_id):
        salary = col("salary")
        in_sales = col("department") == "Sales"
        salary_update = mutations.update(
            warehouse.read("employees"),
            {
                "salary": when(in_sales, scale_amount(salary, "1.15")).otherwise(
                    salary + 5_000
                ),
                "status": when(in_sales, "Promoted").otherwise(col("status")),
            },
            where=col("department").isin("Sales", "IT"),
        )
        changes = salary_update.returning(
            "old.emp_id",
            "old.department",
            _old_salary(),
            col("new.salary").alias("new_salary"),
            col("old.status").alias("old_status"),
            col("new.status").alias("new_status"),
        )
        warehouse.publish(
            {"employees": Replace(salary_update.table), "promotions": Replace(changes)},
            run_id,
        )
    return warehouse.read("promotions")


def raise_by_department_budget(
    spark: SparkSession,
    source: str,
    store: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Raise salaries by 10% in departments with a budget over 100,000, and by 5% in the others.

    Employees with no matching department name get no raise. Also writes
    ``repeated_department_names``, the duplicate names that required a tie-break.
    """
    warehouse = Warehouse(spark, source, store)
    run_id = daily_run_id("raise_by_department_budget", as_of)
    if not warehouse.finished(run_id):
        employees = warehouse.read("employees")
        departments = warehouse.read("departments")
        salary_update = _raise_salaries_by_budget(employees, departments)
        changes = salary_update.returning(
            "old.emp_id",
            "old.matched_dept_id",
            _old_salary(),
            col("new.salary").alias("new_salary"),
        )
        writes = {
            "employees": Replace(salary_update.table.select(employees.columns)),
            "budget_raises": Replace(changes),
            "repeated_department_names": Replace(
                find_duplicate_keys(departments, ["dept_name"])
            ),
        }
        warehouse.publish(writes, run_id)
    return warehouse.read("budget_raises")


def rebudget_departments(
    spark: SparkSession, source: str, store: str | None = None
) -> DataFrame:
    """Set each department's budget to 1.2 times its mean salary, or null if it has no salaries."""
    warehouse = Warehouse(spark, source, store)
    budget_update = _update_department_budgets(
        warehouse.read("departments"), warehouse.read("employees")
    )
    warehouse.publish({"departments": Replace(budget_update.table)})
    return budget_update.returning(
        "old.dept_id",
        "old.dept_name",
        col("old.budget").alias("old_budget"),
        col("new.budget").alias("new_budget"),
    )


def extend_staffed_projects(
    spark: SparkSession,
    source: str,
    store: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Extend projects by 30 days if the budget exceeds 50,000 and the department has 4+ staff."""
    warehouse = Warehouse(spark, source, store)
    run_id = daily_run_id("extend_staffed_projects", as_of)
    if not warehouse.finished(run_id):
        projects = warehouse.read("projects")
        extension = _extend_staffed_projects(
            projects, warehouse.read("departments"), warehouse.read("employees")
        )
        changes = extension.returning(
            "old.project_id",
            "old.staff_count",
            col("old.end_date").alias("old_end_date"),
            col("new.end_date").alias("new_end_date"),
        )
        updated_projects = extension.table.select(projects.columns)
        warehouse.publish(
            {
                "projects": Replace(updated_projects),
                "project_extensions": Replace(changes),
            },
            run_id,
        )
    return warehouse.read("project_extensions")


def clean_incomplete_employees(
    spark: SparkSession, source: str, store: str | None = None
) -> DataFrame:
    """Update or delete employees with a null department or salary, and return the changes.

    Low-paid recent hires with a null department are treated as data entry errors and deleted, as
    are all rows with a null salary. Remaining null departments are set to 'Unassigned'.
    """
    warehouse = Warehouse(spark, source, store)
    salary = col("salary")
    missing_dept = isnull("department")
    is_entry_error = (
        missing_dept & (salary < 40_000) & (col("hire_date") > date(2023, 1, 1))
    )
    deletion = mutations.delete(
        warehouse.read("employees"), is_entry_error | salary.isNull()
    )
    dept_update = mutations.update(
        deletion.table, {"department": lit("Unassigned")}, missing_dept
    )
    warehouse.publish({"employees": Replace(dept_update.table)})
    return deletion.changes.union(dept_update.changes).select(
        "old.emp_id",
        "action",
        "old.salary",
        col("new.department").alias("new_department"),
    )


def delete_unstaffed_departments(
    spark: SparkSession, source: str, store: str | None = None
) -> DataFrame:
    """Delete departments with no employees, and return the deleted rows.

    Employees are matched on department name. A department with a null name is kept, unless no
    employee has a non-null department.
    """
    warehouse = Warehouse(spark, source, store)
    deletion = _delete_unstaffed_departments(
        warehouse.read("departments"), warehouse.read("employees")
    )
    warehouse.publish({"departments": Replace(deletion.table)})
    return deletion.returning(
        "old.dept_id", "old.dept_name", "old.location", "old.budget"
    )


def delete_ended_projects(
    spark: SparkSession,
    source: str,
    store: str | None = None,
    before: date = PROJECT_RETENTION_CUTOFF,
) -> DataFrame:
    """Delete projects that ended before the cutoff, and return the outcome for each.

    Projects referenced by assignments are kept to preserve referential integrity.
    """
    warehouse = Warehouse(spark, source, store)
    projects = warehouse.read("projects")
    ended_projects = projects.filter(col("end_date") < before)
    assignments_fk = Restrict(warehouse.read("assignments"), ["project_id"])
    outcomes, deletions = delete_with_dependants(
        Deletable("projects", projects, "project_id", [assignments_fk]), ended_projects
    )
    warehouse.publish({"projects": Replace(deletions["projects"].table)})
    return ended_projects.join(outcomes, "project_id").select(
        "project_id", "project_name", "budget", "end_date", "outcome", "blocking_rows"
    )


def archive_inactive_employees(
    spark: SparkSession, source: str, store: str | None = None
) -> DataFrame:
    """Move inactive employees to the archive, and return all employees labelled by table.

    Both tables are published atomically, so each employee is always in exactly one
    of them.
    """
    warehouse = Warehouse(spark, source, store)
    employees = warehouse.read("employees")
    if not warehouse.stores("employee_archive"):
        warehouse.publish({"employee_archive": Declare(employees.schema)})
    warehouse.publish(_archive_inactive(employees))
    tables_by_label = {"employees": "employees", "archive": "employee_archive"}
    output_cols = (
        "first_name",
        "last_name",
        "department",
        "salary",
        "hire_date",
        "status",
    )
    return union_all(
        warehouse.read(table).select(
            "emp_id", lit(label).alias("stored_in"), *output_cols
        )
        for label, table in tables_by_label.items()
    ).withColumn("salary", col("salary").cast(SALARY_TYPE))


def maintain_workforce(
    spark: SparkSession,
    source: str,
    store: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Run periodic maintenance on the workforce tables, and return the outcome per employee.

    Raises and regrades all employees, recomputes budgets, deletes terminated and veteran employees
    and old projects, and archives inactive employees. All tables are published atomically.
    """
    warehouse = Warehouse(spark, source, store)
    run_id = daily_run_id("maintain_workforce", as_of)
    if not warehouse.finished(run_id):
        with workspace(spark):
            warehouse.publish(_build_maintenance_writes(warehouse), run_id)
    return warehouse.read("employee_fates")


def _build_maintenance_writes(warehouse: Warehouse) -> dict[str, Write]:
    """Chain the maintenance steps in order and return the resulting writes by table."""
    salary = col("salary")
    regraded = _regrade_employees(warehouse.read("employees"))
    rebudgeted = _update_department_budgets(
        warehouse.read("departments"), regraded
    ).table

    terminated_deletion = mutations.delete(regraded, col("status") == "Terminated")
    departments = materialize(
        _delete_unstaffed_departments(rebudgeted, terminated_deletion.table).table
    )
    project_deletion = mutations.delete(
        warehouse.read("projects"), col("end_date") < PROJECT_RETENTION_CUTOFF
    )
    employee_purge = mutations.delete(
        terminated_deletion.table, salary.isNull() | _is_veteran()
    )

    with_raises = _raise_salaries_by_budget(employee_purge.table, departments).table
    has_emp_prefix = col("first_name").startswith("Emp")
    with_raises = mutations.update(
        with_raises, {"salary": scale_amount(salary, "1.1")}, has_emp_prefix
    ).table
    archive_writes = _archive_inactive(
        materialize(with_raises.select(regraded.columns))
    )
    retained = archive_writes["employees"].rows
    projects = _extend_staffed_projects(
        project_deletion.table, departments, retained
    ).table.select(project_deletion.table.columns)

    outcome_groups = [
        ("kept", retained),
        ("archived", archive_writes["employee_archive"].rows),
        ("deleted", terminated_deletion.returning("old.*")),
        ("deleted", employee_purge.returning("old.*")),
    ]
    outcomes = union_all(
        df.select(
            "emp_id", lit(outcome).alias("fate"), "department", "salary", "status"
        )
        for outcome, df in outcome_groups
    )
    return {
        **archive_writes,
        "it_staff_before": Replace(
            warehouse.read("employees").filter("department = 'IT'")
        ),
        "departments": Replace(departments),
        "projects": Replace(projects),
        "deleted_projects": Replace(project_deletion.returning("old.*")),
        "employee_fates": Replace(outcomes),
    }


def _regrade_employees(employees: DataFrame) -> DataFrame:
    """Raise all salaries by 10%, then update status and department based on the new salary."""
    salary = col("salary")
    salary_band = when(salary > 80_000, "Management").when(salary >= 50_000, "Senior")
    steps = [
        ({"salary": scale_amount(salary, "1.1")}, None),
        ({"status": lit("Senior")}, (salary > 60_000) & _is_veteran()),
        ({"department": salary_band.otherwise("Junior")}, None),
        ({"department": lit(EMPLOYEE_DEFAULTS["department"])}, _is_inactive()),
    ]
    for set_exprs, condition in steps:
        employees = mutations.update(employees, set_exprs, condition).table
    return employees


def _update_department_budgets(
    departments: DataFrame, employees: DataFrame
) -> Mutation:
    salary_stats = employees.groupBy(col("department").alias("dept_name")).agg(
        F.sum("salary").alias("salaries"), count("salary").alias("salaried")
    )
    set_exprs = {
        "budget": safe_divide(expr("salaries * 1.2"), col("salaried"), places=0)
    }
    return mutations.update_from(
        departments, salary_stats, "dept_name", set_exprs, unmatched_too=True
    )


def _raise_salaries_by_budget(employees: DataFrame, departments: DataFrame) -> Mutation:
    """Update all employees and add ``matched_dept_id``, the lowest id with a matching name."""
    budgets = departments.groupBy(col("dept_name").alias("department")).agg(
        F.min("dept_id").alias("matched_dept_id"),
        min_by("budget", "dept_id").alias("budget"),
    )
    salary = col("salary")
    new_salary = (
        when(isnull("matched_dept_id"), salary)
        .when(col("budget") > 100_000, scale_amount(salary, "1.1"))
        .otherwise(scale_amount(salary, "1.05"))
    )
    return mutations.update(
        lookup_join(employees, budgets, "department"), {"salary": new_salary}
    )


def _extend_staffed_projects(
    projects: DataFrame, departments: DataFrame, employees: DataFrame
) -> Mutation:
    """Extend eligible projects and add ``staff_count``, the headcount by department name."""
    counts_by_name = (
        employees.groupBy("department").count().toDF("dept_name", "staff_count")
    )
    counts_by_id = lookup_join(departments, counts_by_name, "dept_name").select(
        "dept_id", "staff_count"
    )
    return mutations.update(
        lookup_join(projects, counts_by_id, "dept_id"),
        {"end_date": date_add("end_date", EXTENSION_DAYS)},
        where=(col("budget") > 50_000) & (col("staff_count") > 3),
    )


def _delete_unstaffed_departments(
    departments: DataFrame, employees: DataFrame
) -> Mutation:
    used_names = employees.select("department").filter("department IS NOT NULL")
    return mutations.delete_flagged(
        flag_not_in(departments, "dept_name", used_names, "idle"), "idle"
    )


def _archive_inactive(employees: DataFrame) -> dict[str, Write]:
    deletion = mutations.delete(employees, _is_inactive())
    archived = deletion.returning("old.*")
    return {"employees": Replace(deletion.table), "employee_archive": Append(archived)}


def _old_salary() -> Column:
    return col("old.salary").cast(SALARY_TYPE).alias("old_salary")


def _is_veteran() -> Column:
    return col("hire_date") < VETERAN_HIRE_CUTOFF


def _is_inactive() -> Column:
    return col("status") == "Inactive"
