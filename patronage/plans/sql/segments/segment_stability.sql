-- uses: rfm_segments, variant_segments
SELECT variant, coalesce(usual.segment, 'ALL') AS baseline_segment, count(*) AS customers,
       count(*) FILTER (other.segment <> usual.segment) AS n_changed,
       100 * n_changed / customers AS pct_changed
FROM variant_segments AS other JOIN rfm_segments AS usual USING (customer_id)
GROUP BY variant, ROLLUP (usual.segment)
