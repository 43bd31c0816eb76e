-- uses: inclusion_stats
SELECT DISTINCT mode_id, base_count, final_count FROM inclusion_stats
