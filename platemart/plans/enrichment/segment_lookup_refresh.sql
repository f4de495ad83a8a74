WITH extended AS (
    SELECT entry_id, cd_typ_cons, segment, sous_segment, NULL::BIGINT AS proposal_row_id FROM type_codes
    UNION ALL
    SELECT (SELECT coalesce(max(entry_id), 0) FROM type_codes) + row_number() OVER (ORDER BY row_id),
           cd_typ_cons, segment, sous_segment, row_id
    FROM {{titled_sheet_rows}}
), restated AS (
    WITH type_codes AS (SELECT * FROM extended),
    deciding AS (
        SELECT upper(trim(cd_typ_cons, E' \t\n\r')) AS cd_typ_cons_key, proposal_row_id
        FROM type_codes JOIN {{segment_hierarchy_repair}} r USING (entry_id)
        WHERE lookup_name = 'type_codes' AND r.segment IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY cd_typ_cons_key ORDER BY entry_id) = 1
    )
    SELECT reg_id, datv, cd_typ_cons, segment, sous_segment, matched_pass, proposal_row_id
    FROM {{labelled_registrations}}
    JOIN {{segment_two_pass_lookup}} USING (reg_id)
    LEFT JOIN deciding USING (cd_typ_cons_key)
)
SELECT reg_id, datv, cd_typ_cons, o.segment AS old_segment, o.sous_segment AS old_sous_segment,
       o.matched_pass AS old_pass, n.segment, n.sous_segment, n.matched_pass, proposal_row_id
FROM restated n JOIN {{segment_two_pass_lookup}} o USING (reg_id)
WHERE o.segment IS DISTINCT FROM n.segment OR o.sous_segment IS DISTINCT FROM n.sous_segment
   OR o.matched_pass <> n.matched_pass
