SELECT page_id, card_idx, ordinal, stage, group_label FROM ml
