-- Both sources' dimension rows, on the columns that they share.
SELECT * EXCLUDE (id_execucao) FROM course_dim_batch_build
UNION ALL BY NAME
SELECT * EXCLUDE (cd_tipo_oferta) FROM offer_dim_build
