"""Operations for preparing language-model training data at corpus scale.

Web archives and text extraction, language identification, exact and near
de-duplication, repeated-passage removal, benchmark decontamination, toxicity
scoring, quality by weak supervision, phrase mining, detection of repeating
phrases, and byte-level tokenization with edit-aware token counts.
"""
