-- uses: brake_event_enrichment
SELECT * EXCLUDE (abs_towing, abs_towed) FROM brake_event_enrichment WHERE vehicle_id IS NOT NULL
