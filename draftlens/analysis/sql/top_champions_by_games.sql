SELECT row_number() OVER (ORDER BY picks DESC, champion)::INT AS place, *
FROM {{champion_records}}
QUALIFY place <= 10
