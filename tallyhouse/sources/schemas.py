"""Declared schemas of the input tables. Each table's first column is its primary key."""

from functools import cache

from pyspark.sql.types import StructType

DECLARED_SCHEMAS = {
    "bank_customers": """
        customer_id string, iin string, full_name string, phone string, email string,
        status string, created_at timestamp, daily_limit_kzt decimal(18,2)""",
    "bank_accounts": """
        account_id string, customer_id string, account_number string, currency string,
        balance decimal(18,2), is_active boolean, opened_at timestamp, closed_at timestamp""",
    "exchange_rates": """
        rate_id string, from_currency string, to_currency string, rate decimal(18,8),
        valid_from timestamp, valid_to timestamp""",
    "bank_transactions": """
        transaction_id string, from_account_id string, to_account_id string,
        amount decimal(18,2), currency string, exchange_rate decimal(18,8),
        amount_kzt decimal(18,2), type string, status string, created_at timestamp,
        completed_at timestamp, description string""",
    "transfer_requests": """
        request_id bigint, from_account_number string, to_account_number string,
        amount decimal(18,2), currency string, description string, requested_at timestamp""",
    "transfer_arrivals": """
        arrival_id bigint, request_id bigint, from_account_number string,
        to_account_number string, amount decimal(18,2), currency string, description string,
        requested_at timestamp, received_at timestamp""",
    "payroll_batches": """
        batch_id bigint, company_account_number string, payments string,
        submitted_at timestamp""",
    "row_changes": """
        change_id bigint, statement_id bigint, table_name string, action string,
        record_id string, new_values string, changed_by string, changed_at timestamp,
        ip_address string""",
    "employees": """
        emp_id bigint, first_name string, last_name string, department string, dept_id bigint,
        salary decimal(10,2), hire_date date, status string, manager_id bigint, email string,
        phone string, age int""",
    "departments": """
        dept_id bigint, dept_name string, location string, budget int, manager_id bigint""",
    "projects": """
        project_id bigint, project_name string, dept_id bigint, budget decimal(12,2),
        start_date date, end_date date, status string""",
    "assignments": """
        assignment_id bigint, employee_id bigint, project_id bigint, hours_worked decimal(5,1),
        assignment_date date""",
    "grant_log": """
        seq bigint, action string, grantee string, role_name string, object_name string,
        privilege string, logged_at timestamp""",
    "customer": """
        c_custkey bigint, c_name string, c_nationkey int, c_acctbal double,
        c_mktsegment string""",
    "part": """
        p_partkey bigint, p_name string, p_brand string, p_type string, p_size int,
        p_retailprice double""",
    "orders": """
        o_orderkey bigint, o_custkey bigint, o_orderstatus string, o_totalprice double,
        o_orderdate timestamp_ntz, o_orderpriority string""",
    "lineitem": """
        l_orderkey bigint, l_partkey bigint, l_suppkey bigint, l_linenumber int,
        l_quantity double, l_extendedprice double, l_discount double, l_tax double,
        l_returnflag string, l_linestatus string, l_shipdate timestamp_ntz""",
}

# Salary raises and bulk postings never reject rows, so these columns are stored with wider types.
STORED_TYPES = {
    "employees": {"salary": "decimal(18,2)"},
    "bank_accounts": {"balance": "decimal(28,2)"},
}
# Once rewritten, these tables are partitioned by the day of the given column.
DAY_PARTITION_COLUMNS = {"bank_transactions": "created_at"}


@cache
def schema_of(table: str) -> StructType:
    if table not in DECLARED_SCHEMAS:
        raise KeyError(f"No table named {table!r} is declared or stored")
    return StructType.fromDDL(DECLARED_SCHEMAS[table])


def stored_types(table: str) -> dict[str, str]:
    return STORED_TYPES.get(table, {})


def declared_types(table: str) -> dict[str, str]:
    """Return the declared source types of the columns that are widened in storage."""
    return {
        name: schema_of(table)[name].dataType.simpleString()
        for name in stored_types(table)
    }


def stored_schema_of(table: str) -> StructType:
    types = {field.name: field.dataType.simpleString() for field in schema_of(table)}
    return StructType.fromDDL(
        ", ".join(map(" ".join, (types | stored_types(table)).items()))
    )


def primary_key_of(table: str) -> str:
    return schema_of(table).names[0]


def columns_of(table: str, *names: str) -> StructType:
    """Return the schema of the named columns, defaulting to all but the primary key."""
    schema = schema_of(table)
    return StructType([schema[name] for name in names or schema.names[1:]])
