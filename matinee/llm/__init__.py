"""Text preprocessing for language-model training: filtering, deduplication, scoring, chat formatting and tokenization.

Each module implements one operator as DataFrame functions, ``queries`` applies them to a directory of tables, and
``kernels`` contains the code that runs inside tasks. The rest of the library does not depend on this package.

Throughout the package, null text is treated as empty, and words are delimited by ASCII whitespace.
"""
