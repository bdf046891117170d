SELECT vaccine_rank, vaccine_name, administrations::INTEGER AS administrations
FROM ranked_vaccines WHERE vaccine_rank <= 5
