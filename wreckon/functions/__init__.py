"""Row-level column expressions that run entirely in generated JVM code."""
