SELECT 'kpis.kpi_sector_cost' AS table_name, count(*) AS row_count FROM (
-- include: analytics/kpi_sector_cost
)
UNION ALL
SELECT 'kpis.kpi_mean_order_cost_by_sector' AS table_name, count(*) AS row_count FROM (
-- include: analytics/kpi_mean_order_cost_by_sector
)
UNION ALL
SELECT 'kpis.kpi_maintenance_type_share' AS table_name, count(*) AS row_count FROM (
-- include: analytics/kpi_maintenance_type_share
)
UNION ALL
SELECT 'kpis.kpi_open_versus_completed' AS table_name, count(*) AS row_count FROM (
-- include: analytics/kpi_open_versus_completed
)
UNION ALL
SELECT 'kpis.kpi_equipment_mttr' AS table_name, count(*) AS row_count FROM (
-- include: analytics/kpi_equipment_mttr
)
UNION ALL
SELECT 'kpis.kpi_downtime_by_sector_and_equipment' AS table_name, count(*) AS row_count FROM (
-- include: analytics/kpi_downtime_by_sector_and_equipment
)
UNION ALL
SELECT 'kpis.kpi_monthly_failure_recurrence' AS table_name, count(*) AS row_count FROM (
-- include: analytics/kpi_monthly_failure_recurrence
)
UNION ALL
SELECT 'kpis.kpi_critical_equipment_top_mttr' AS table_name, count(*) AS row_count FROM (
-- include: analytics/kpi_critical_equipment_top_mttr
)
UNION ALL
SELECT 'kpis.kpi_technician_monthly_completions' AS table_name, count(*) AS row_count FROM (
-- include: analytics/kpi_technician_monthly_completions
)
UNION ALL
SELECT 'kpis.kpi_labour_cost_by_specialty' AS table_name, count(*) AS row_count FROM (
-- include: analytics/kpi_labour_cost_by_specialty
)
UNION ALL
SELECT 'kpis.kpi_service_time_by_seniority' AS table_name, count(*) AS row_count FROM (
-- include: analytics/kpi_service_time_by_seniority
)
