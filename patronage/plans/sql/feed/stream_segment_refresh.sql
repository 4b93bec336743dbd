-- uses: rfm_segments, final = scored(ledger: combined_ledger)
SELECT final.* EXCLUDE (population), rfm_segments.segment AS starting_segment
FROM final LEFT JOIN rfm_segments USING (customer_id)
