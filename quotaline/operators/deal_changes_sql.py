"""Reference SQL (DuckDB) for the deal export: conforming, merging, stage movement."""

from quotaline.functions.sqltext import clean

_FIELDS = ("Opp_ID", "Acct_ID", "Owner_ID", "Opp_Amt", "Create_Date", "Close_Date", "Opp_Status",
           "Opp_Stage", "Region", "record_status", "Modified_At", "source_file")

_TRIMMED = ",\n         ".join(f"{clean(c)} AS {c}" for c in _FIELDS)

TYPED_CHANGES = f"""
trimmed AS (
  SELECT {_TRIMMED}
  FROM (SELECT DISTINCT {", ".join(_FIELDS)} FROM deal_changes) d
),
typed AS (
  SELECT *,
    CASE WHEN regexp_full_match(Opp_ID, '[0-9]+') THEN TRY_CAST(Opp_ID AS BIGINT) END AS deal_id,
    CASE WHEN Opp_Amt IS NULL THEN CAST(0 AS DECIMAL(18,2))
         WHEN regexp_full_match(Opp_Amt, '-?[0-9]+([.][0-9]{{1,2}})?')
           THEN TRY_CAST(Opp_Amt AS DECIMAL(18,2)) END AS booking_value,
    CASE WHEN regexp_full_match(Create_Date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
         THEN CAST(try_strptime(Create_Date, '%Y-%m-%d') AS DATE) END AS created_date,
    CASE WHEN regexp_full_match(Close_Date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
         THEN CAST(try_strptime(Close_Date, '%Y-%m-%d') AS DATE) END AS booking_date,
    CASE WHEN regexp_full_match(Modified_At,
                                '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
         THEN try_strptime(Modified_At, '%Y-%m-%d %H:%M:%S') END AS parsed_modified_at
  FROM trimmed
),
ruled AS (
  SELECT *,
    CASE WHEN coalesce(record_status IN ('Test', 'Deleted'), FALSE) THEN 'excluded_status'
         WHEN deal_id IS NULL OR booking_value IS NULL
           OR (Create_Date IS NOT NULL AND created_date IS NULL)
           OR (Close_Date IS NOT NULL AND booking_date IS NULL)
           OR (Modified_At IS NOT NULL AND parsed_modified_at IS NULL) THEN 'bad_format' END AS rule
  FROM typed
),
accepted AS (
  SELECT deal_id, Acct_ID AS account_id, Owner_ID AS rep_id, booking_value, created_date,
         booking_date, Opp_Status AS booking_status, Opp_Stage AS stage, Region AS region,
         record_status, parsed_modified_at AS modified_at, source_file
  FROM ruled WHERE rule IS NULL
)"""

INGEST_DEAL_CHANGES = "WITH " + TYPED_CHANGES.strip() + "\nSELECT * FROM accepted"

_TIES = ("source_file", "booking_value", "stage", "region", "booking_status", "rep_id",
         "account_id", "created_date", "booking_date", "record_status")
_FILLED = " + ".join(f"CAST({c} IS NOT NULL AS INTEGER)" for c in _TIES[1:])
_ORDER_ASC = ", ".join(["modified_at", f"({_FILLED})"] + [f"{c} NULLS FIRST" for c in _TIES])
_ORDER_DESC = ", ".join(["modified_at DESC", f"({_FILLED}) DESC"]
                        + [f"{c} DESC NULLS LAST" for c in _TIES])

_TAKE = "coalesce(d.updated_at < timezone('UTC', c.modified_at), FALSE)"

MERGE_DEAL_CHANGES = "WITH " + TYPED_CHANGES.strip() + f""",
latest AS (
  SELECT * FROM accepted
  QUALIFY row_number() OVER (PARTITION BY deal_id ORDER BY {_ORDER_DESC}) = 1
)
SELECT d.deal_id, d.account_id, d.rep_id, d.rep_name, d.manager_name, d.region, d.created_date,
       d.booking_date, d.booking_value, d.booking_status, d.stage, d.product_type,
       d.record_status, d.updated_at
FROM deals d LEFT JOIN latest c ON c.deal_id = d.deal_id
WHERE c.deal_id IS NULL OR NOT {_TAKE}
UNION ALL
SELECT c.deal_id, c.account_id, c.rep_id, r.rep_name, r.manager_name, c.region, c.created_date,
       c.booking_date, c.booking_value, c.booking_status, c.stage, d.product_type,
       c.record_status, timezone('UTC', c.modified_at) AS updated_at
FROM latest c LEFT JOIN deals d ON d.deal_id = c.deal_id LEFT JOIN reps r ON r.rep_id = c.rep_id
WHERE d.deal_id IS NULL OR {_TAKE}
"""

STAGE_TRANSITIONS = "WITH " + TYPED_CHANGES.strip() + f""",
pairs AS (
  SELECT deal_id, stage AS to_stage,
         lag(stage) OVER (PARTITION BY deal_id ORDER BY {_ORDER_ASC}) AS from_stage,
         row_number() OVER (PARTITION BY deal_id ORDER BY {_ORDER_ASC}) AS n
  FROM accepted
)
SELECT from_stage, to_stage, count(*) AS transitions, count(DISTINCT deal_id) AS deals
FROM pairs WHERE n > 1 AND from_stage IS DISTINCT FROM to_stage
GROUP BY from_stage, to_stage
"""

ORACLES = {
    "ingest_deal_changes": INGEST_DEAL_CHANGES,
    "merge_deal_changes": MERGE_DEAL_CHANGES,
    "stage_transitions": STAGE_TRANSITIONS,
}
