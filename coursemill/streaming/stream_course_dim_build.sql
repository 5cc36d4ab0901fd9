-- The batch build's rows, whatever the batches.
SELECT * EXCLUDE (id_execucao) FROM course_dim_batch_build
