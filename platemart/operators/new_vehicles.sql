SELECT * FROM {{labelled_registrations}} WHERE im_ri = 10
