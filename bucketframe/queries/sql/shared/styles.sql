SELECT * FROM (VALUES
    (1, 'numeric', '0123456789'),
    (2, 'hex', '0123456789abcdef'),
    (3, 'letters', 'abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ'),
    (4, 'nonnumeric', 'abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ!-_.*''()'),
    (5, 'alphanumerics', '0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ'),
    (6, 'all', '0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ!-_.*''()')
) AS styles(width_rank, style, alphabet)
