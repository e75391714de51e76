-- The 15 fields in order.
FROM (
    VALUES ('age', 1, 'numeric'), ('workclass', 2, 'text'), ('fnlwgt', 3, 'numeric'),
           ('education', 4, 'text'), ('education_num', 5, 'numeric'), ('marital_status', 6, 'text'),
           ('occupation', 7, 'text'), ('relationship', 8, 'text'), ('race', 9, 'text'),
           ('sex', 10, 'text'), ('capital_gain', 11, 'numeric'), ('capital_loss', 12, 'numeric'),
           ('hours_per_week', 13, 'numeric'), ('native_country', 14, 'text'), ('income', 15, 'text')
) fields (column_name, position, kind)
