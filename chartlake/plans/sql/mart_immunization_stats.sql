SELECT
    (SELECT count(DISTINCT patient_id) FROM immunizations WHERE is_influenza)
        AS patients_with_influenza_vaccine,
    list(struct_pack(vaccine_name, administrations) ORDER BY vaccine_rank) AS top_5_vaccines
FROM ranked_vaccines WHERE vaccine_rank <= 5
