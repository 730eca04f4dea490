"""Operations that prepare text corpora for language-model training.

Each module holds one operation with its own general interface; nothing else
in the library imports this subpackage.
"""
