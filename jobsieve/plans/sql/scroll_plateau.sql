-- With 0 put in front, step s is element s + 1 of a list.
WITH readings AS (
    SELECT DISTINCT page_id,
        list_concat([0], [h FOR h IN scroll_heights IF h IS NOT NULL]) AS heights,
        list_concat([0], [c FOR c IN card_counts IF c IS NOT NULL]) AS counts
    FROM result_pages
),
steps AS (
    SELECT *,
        [s FOR s IN range(5, len(heights)) IF list_unique(heights[s - 4:s + 1]) = 1][1] AS stuck,
        [s FOR s IN range(2, len(counts)) IF list_unique(counts[s - 1:s + 1]) = 1][1] AS steady,
        [s FOR s IN range(1, len(counts)) IF counts[s + 1] >= 25][1] AS filled,
        if(len(counts) > 20, 20, NULL) AS exhausted
    FROM readings
)
SELECT page_id, stuck::INT AS stuck_step, least(steady, filled, exhausted)::INT AS stop_step,
    CASE stop_step WHEN steady THEN 'stable' WHEN filled THEN 'full' WHEN exhausted THEN 'max_steps'
    END AS stop_reason,
    counts[stop_step + 1] AS cards_at_stop
FROM steps
