"""Reference SQL for the only experiment job that requires no training."""

TOP_SIGNED_COEFFICIENTS = """
SELECT model_name, CASE WHEN weight > 0 THEN 'positive' ELSE 'negative' END AS direction,
  row_number() OVER (
    PARTITION BY model_name, weight > 0 ORDER BY abs(weight) DESC, term_no)::INT AS strength_rank,
  CASE WHEN term_kind = 'level' THEN feature || '_' || level_name ELSE feature END AS term_name,
  weight AS coefficient
FROM model_terms WHERE weight <> 0 QUALIFY strength_rank <= 10
"""
