"""Column expressions shared by the jobs. All of them are built-in Spark SQL functions, so they
run inside whole-stage code generation; only the HTML form reader uses Python (Arrow batches)."""
