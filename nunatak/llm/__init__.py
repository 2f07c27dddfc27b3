"""Operations on large text corpora: filtering, de-duplication, token counts and mixing."""
