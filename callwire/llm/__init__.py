"""Operations that prepare a text corpus for training language models.

Every operator takes and returns DataFrames and keeps its own settings as
arguments; `callwire.llm.jobs` applies them to a folder of tables.
"""
