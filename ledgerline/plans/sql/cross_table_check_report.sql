-- needs: staging_checks, shared_symbols, unprofiled_coins, staging_rowcount_vs_archive, staging_fewer_than_raw, archive_equality
-- Failure numbers of checks within and between tables, an error above 100.
WITH numbers AS (
    SELECT check_name, failures FROM staging_checks WHERE check_name = 'accepted_range_market_cap_rank'
    UNION ALL SELECT 'unique_symbol', count(*) FROM shared_symbols
    UNION ALL SELECT 'relationships_coin_id', count(*) FROM unprofiled_coins
    UNION ALL SELECT 'equal_rowcount_archive', coalesce(sum(diff_count), 0) FROM staging_rowcount_vs_archive
    UNION ALL SELECT 'fewer_rows_than_raw', coalesce(sum(row_count_delta), 0) FROM staging_fewer_than_raw
    UNION ALL SELECT 'equality_archive', count(*) + abs(count(*) FILTER (which_diff = 'a_minus_b')
                                                        - count(*) FILTER (which_diff = 'b_minus_a'))
    FROM archive_equality
)
SELECT check_name, CAST(failures AS BIGINT) AS failures,
       CASE WHEN failures > 100 THEN 'error' WHEN failures > 0 THEN 'warn' ELSE 'pass' END AS severity
FROM numbers
