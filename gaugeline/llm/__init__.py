"""Text corpus preparation for language-model training: extraction, filtering, dedup and packing.

Document operators read the columns ``doc_id`` (an integer) and ``text``. Those that add columns
replace any of the same name; all others ignore extra columns. Several scan their input more than
once, so pass a materialized table rather than an expensive query plan.
"""
