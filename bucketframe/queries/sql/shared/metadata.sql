list_sort(list_transform(coalesce(map_entries(user_metadata), []), lambda e: [e.key, coalesce(e.value, '')]))
