"""Declared schemas of the ERP snapshot tables and the API request log.

Every read goes through one of these, so a file written by an older program
version can never change a column's type silently.  Money is decimal(15,2),
percentages decimal(5,2), timestamps are zone-free (timestamp_ntz).
"""

from __future__ import annotations

from pyspark.sql.types import StructType

TABLE_DDL: dict[str, str] = {
    "erp_users": """
        id BIGINT, name STRING, email STRING, role_id BIGINT, role STRING,
        division STRING, sector STRING, phone STRING, address STRING, qid STRING,
        cr_number STRING, start_date DATE, renewal_date DATE, contract_type STRING,
        company_name STRING, qid_doc_url STRING, cr_doc_url STRING, client_id BIGINT,
        is_deleted BOOLEAN, status STRING, created_at TIMESTAMP_NTZ,
        updated_at TIMESTAMP_NTZ
    """,
    "client_accounts": """
        id BIGINT, name STRING, email STRING, phone STRING, address STRING,
        contact_person STRING, division STRING, sector STRING, client_code STRING,
        status STRING, credit_limit DECIMAL(15,2), user_id BIGINT, is_deleted BOOLEAN,
        created_at TIMESTAMP_NTZ, updated_at TIMESTAMP_NTZ,
        licenses ARRAY<STRUCT<id: BIGINT, license_name: STRING, license_type: STRING,
            license_number: STRING, expiry_date: DATE, document_url: STRING>>,
        agreements ARRAY<STRUCT<id: BIGINT, title: STRING, file_url: STRING,
            start_date: DATE, end_date: DATE>>,
        credit_requests ARRAY<STRUCT<id: BIGINT, amount: DECIMAL(15,2), reason: STRING,
            approval_status: STRING, requested_by: BIGINT, created_at: TIMESTAMP_NTZ>>
    """,
    "invoices": """
        id BIGINT, invoice_number STRING, division STRING, client_id BIGINT,
        client_name STRING, project_name STRING, invoice_date DATE, due_date DATE,
        subtotal DECIMAL(15,2), tax_rate DECIMAL(5,2), tax_amount DECIMAL(15,2),
        discount DECIMAL(15,2), total_amount DECIMAL(15,2), amount_paid DECIMAL(15,2),
        balance_amount DECIMAL(15,2), status STRING, approval_status STRING,
        invoice_type STRING, payment_terms STRING, notes STRING, manager_id BIGINT,
        is_deleted BOOLEAN, created_at TIMESTAMP_NTZ, updated_at TIMESTAMP_NTZ,
        items ARRAY<STRUCT<id: BIGINT, description: STRING, quantity: DECIMAL(15,2),
            unit_price: DECIMAL(15,2), total: DECIMAL(15,2), created_at: TIMESTAMP_NTZ>>
    """,
    "payments": """
        id BIGINT, invoice_id BIGINT, payment_date DATE, amount DECIMAL(15,2),
        payment_method STRING, reference_number STRING, notes STRING,
        is_deleted BOOLEAN, division STRING, created_at TIMESTAMP_NTZ
    """,
    "internal_expenses": """
        id BIGINT, category STRING, description STRING, total_amount DECIMAL(15,2),
        date DATE, allocation_type STRING, approval_status STRING, vendor STRING,
        payment_method STRING, tax_rate DECIMAL(5,2), tax_amount DECIMAL(15,2),
        reference_id STRING, notes STRING, user_id BIGINT, expense_type STRING,
        division STRING, is_deleted BOOLEAN, created_at TIMESTAMP_NTZ,
        updated_at TIMESTAMP_NTZ,
        allocations ARRAY<STRUCT<id: BIGINT, division: STRING, percentage: DECIMAL(5,2),
            amount: DECIMAL(15,2), created_at: TIMESTAMP_NTZ>>
    """,
    "projects": """
        id BIGINT, project_name STRING, client_id BIGINT, client_name STRING,
        manager_id BIGINT, manager STRING, contract_value DECIMAL(15,2),
        start_date DATE, end_date DATE, description STRING, division STRING,
        status STRING, created_at TIMESTAMP_NTZ, updated_at TIMESTAMP_NTZ,
        expenses ARRAY<STRUCT<id: BIGINT, description: STRING, amount: DECIMAL(15,2),
            expense_date: DATE, created_at: TIMESTAMP_NTZ>>,
        jobs ARRAY<STRUCT<id: BIGINT, title: STRING, description: STRING,
            status: STRING, assigned_to: BIGINT, due_date: DATE,
            created_at: TIMESTAMP_NTZ, updated_at: TIMESTAMP_NTZ>>
    """,
    "leads": """
        id BIGINT, name STRING, company STRING, email STRING, phone STRING,
        status STRING, division STRING, source STRING, notes STRING, priority STRING,
        assigned_to BIGINT, created_by BIGINT, reason_lost STRING,
        next_follow_up_date DATE, created_at TIMESTAMP_NTZ, updated_at TIMESTAMP_NTZ,
        follow_ups ARRAY<STRUCT<id: BIGINT, user_id: BIGINT, note: STRING,
            next_follow_up_date: DATE, created_at: TIMESTAMP_NTZ>>
    """,
    "employees": """
        id BIGINT, name STRING, role STRING, division STRING, status STRING,
        company STRING, joined_date DATE, qid_number STRING, qid_expiry DATE,
        passport_number STRING, passport_expiry DATE, email STRING, phone STRING,
        address STRING, documents STRING, created_at TIMESTAMP_NTZ,
        updated_at TIMESTAMP_NTZ
    """,
    "quotations": """
        id BIGINT, qtn_number STRING, client_id BIGINT, division STRING,
        total_amount DECIMAL(15,2), discount DECIMAL(15,2), status STRING,
        items STRING, valid_until TIMESTAMP_NTZ, terms STRING, project_name STRING,
        client_name STRING, salesman STRING, created_at TIMESTAMP_NTZ,
        updated_at TIMESTAMP_NTZ
    """,
    "boqs": """
        id BIGINT, boq_number STRING, project_name STRING, client_name STRING,
        client_id BIGINT, manager_id BIGINT, division STRING, status STRING,
        subtotal DECIMAL(15,2), tax_percentage DECIMAL(5,2), tax_amount DECIMAL(15,2),
        discount DECIMAL(15,2), total_amount DECIMAL(15,2), items STRING,
        title STRING, sector STRING, date DATE, created_at TIMESTAMP_NTZ,
        updated_at TIMESTAMP_NTZ
    """,
    "proposals": """
        id BIGINT, proposal_number STRING, client_id BIGINT, project_title STRING,
        proposal_date DATE, valid_until DATE, status STRING,
        total_amount DECIMAL(15,2), created_at TIMESTAMP_NTZ,
        updated_at TIMESTAMP_NTZ,
        items ARRAY<STRUCT<id: BIGINT, description: STRING, quantity: DECIMAL(15,2),
            unit_price: DECIMAL(15,2), total: DECIMAL(15,2)>>
    """,
    "api_requests": """
        request_id STRING, seq BIGINT, sent_at TIMESTAMP_NTZ,
        received_at TIMESTAMP_NTZ, user_id BIGINT, role STRING,
        user_division STRING, method STRING, route STRING, target_id STRING,
        body STRING, ip_address STRING, user_agent STRING
    """,
    "payment_corrections": """
        request_id STRING, seq BIGINT, received_at TIMESTAMP_NTZ, user_id BIGINT,
        role STRING, method STRING, route STRING, target_id STRING, body STRING
    """,
}


def table_schema(name: str) -> StructType:
    """The declared StructType of one table."""
    return StructType.fromDDL(" ".join(TABLE_DDL[name].split()))
