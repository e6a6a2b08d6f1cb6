-- uses: home_perimeter as warehouse, warehouse_cases
FROM warehouse_cases
