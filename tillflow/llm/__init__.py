"""Operations on text corpora for preparing training data.

Every operator takes DataFrames and returns DataFrames. `jobs` applies each of them to a
`documents` table; the other modules hold one operator each.
"""
